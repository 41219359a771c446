"""Convert report blocks to the nested JSON objects expected by the page service."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tallyhouse.functions import markdown


def json_object(**fields: Column | str | bool) -> Column:
    """Build a struct with the fields in the given order. Python values become literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def to_compact_json(value: Column) -> Column:
    """Serialize to compact JSON, omitting null fields so that one struct schema can represent every block type."""
    return to_json(value, {"ignoreNullFields": "true"})


def page_blocks(sources: Column) -> Column:
    """Convert an array of Markdown blocks to block objects for a regular page, with native tables and links."""
    return transform(_classify_blocks(sources), _page_block)


def database_page_blocks(sources: Column) -> Column:
    """Build block objects for a database page, where tables are plain text and links are not parsed."""
    return transform(_classify_blocks(sources), _database_page_block)


def body_rows_json(table: Column) -> Column:
    """Serialize a table's rows, excluding the header, as comma-separated JSON objects without enclosing brackets."""
    body_rows = F.filter(markdown.parse_table_rows(table), lambda _, index: index > 0)
    return btrim(to_compact_json(transform(body_rows, _table_row)), lit("[]"))


def _classify_blocks(sources: Column) -> Column:
    blocks = transform(
        sources,
        lambda source: json_object(source=source, kind=markdown.block_type(source)),
    )
    return transform(
        blocks,
        lambda block: block.withField(
            "content", markdown.block_content(block["source"], block["kind"])
        ),
    )


def _page_block(block: Column) -> Column:
    rows = transform(markdown.parse_table_rows(block["source"]), _table_row)
    table = get(transform(array(rows), _table_body), 0)
    return _block(block, _linked_text, "table", table)


def _database_page_block(block: Column) -> Column:
    code = json_object(rich_text=_plain_text(block["source"]), language="plain text")
    return _block(block, _bold_only_text, "code", code)


def _block(
    block: Column,
    render_prose: Callable[[Column], Column],
    table_type: str,
    table_body: Column,
) -> Column:
    kind = block["kind"]
    body_by_type = {
        **dict.fromkeys(
            markdown.HEADING_TYPES, json_object(rich_text=_plain_text(block["content"]))
        ),
        **dict.fromkeys(
            markdown.PROSE_TYPES, json_object(rich_text=render_prose(block["content"]))
        ),
        "divider": json_object(nothing=lit(None).cast("string")),
    }
    fields = {name: when(kind == name, body) for name, body in body_by_type.items()}
    fields[table_type] = when(kind == "table", table_body)
    return json_object(
        object="block", type=when(kind == "table", table_type).otherwise(kind), **fields
    )


def _table_row(cells: Column) -> Column:
    return json_object(
        object="block",
        type="table_row",
        table_row=json_object(cells=transform(cells, _linked_text)),
    )


def _table_body(rows: Column) -> Column:
    width = size(get(rows, 0)["table_row"]["cells"])
    return json_object(
        table_width=width, has_column_header=True, has_row_header=False, children=rows
    )


def _plain_text(content: Column) -> Column:
    return array(
        _text_object(
            content, lit(None).cast("string"), lit(None).cast("struct<bold:boolean>")
        )
    )


def _linked_text(content: Column) -> Column:
    def render_span(span: Column) -> Column:
        return _text_object(
            span["content"], span["url"], when(span["bold"], json_object(bold=True))
        )

    return transform(markdown.parse_rich_spans(content), render_span)


def _bold_only_text(content: Column) -> Column:
    def render_span(span: Column) -> Column:
        return _text_object(
            span["content"], span["url"], json_object(bold=when(span["bold"], True))
        )

    annotated = transform(markdown.parse_bold_spans(content), render_span)
    return when(markdown.has_only_markers(content), _plain_text(content)).otherwise(
        annotated
    )


def _text_object(content: Column, url: Column, annotations: Column) -> Column:
    text = json_object(
        content=content, link=when(url.isNotNull(), json_object(url=url))
    )
    return json_object(type="text", text=text, annotations=annotations)
