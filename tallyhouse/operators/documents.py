"""Parse Markdown reports into blocks, table cells and spans.

The operators accept any DataFrame with a ``markdown`` column and pass its other columns through. Each document is
parsed within its partition, so no shuffle or sort is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, posexplode, size, split, when

from tallyhouse.functions import markdown
from tallyhouse.functions.page_json import to_compact_json, page_blocks
from tallyhouse.plans.wide_rows import compute_once, ensure_min_parallelism


def split_blocks(docs: DataFrame) -> DataFrame:
    """Return one row per block with its 0-based ``block_no`` and ``source`` text."""
    blocks = posexplode(markdown.split_blocks(col("markdown"))).alias(
        "block_no", "source"
    )
    return ensure_min_parallelism(docs).select("*", blocks).drop("markdown")


def parse_markdown_blocks(docs: DataFrame) -> DataFrame:
    """Split documents into blocks and add ``block_type``, ``content`` and ``line_count``."""
    source = col("source")
    return compute_once(
        split_blocks(docs), "block_type", markdown.block_type(source)
    ).withColumns(
        {
            "content": markdown.block_content(source, col("block_type")),
            "line_count": size(split(source, "\n")),
        }
    )


def extract_table_texts(docs: DataFrame) -> DataFrame:
    """Return the table blocks, with each table's full text in ``source``."""
    return parse_markdown_blocks(docs).where("block_type = 'table'")


def extract_table_cells(docs: DataFrame) -> DataFrame:
    """Return one row per table ``cell``, with 1-based ``row_no`` and ``column_no``. The header is row 1."""
    return _explode_grid(
        extract_table_texts(docs), markdown.parse_table_rows(col("source"))
    )


def extract_rich_text_spans(docs: DataFrame) -> DataFrame:
    """Extract plain, bold and link spans from table cells, paragraphs and list items. Prose uses row and column 0."""
    block_type = col("block_type")
    grid = when(
        block_type == "table", markdown.parse_table_rows(col("source"))
    ).otherwise(array(array("content")))
    texts = _explode_grid(
        parse_markdown_blocks(docs).where(
            block_type.isin("table", *markdown.PROSE_TYPES)
        ),
        grid,
    )
    return _explode_spans(texts, markdown.parse_rich_spans(col("cell")))


def extract_bold_spans(docs: DataFrame) -> DataFrame:
    """Extract plain and bold spans from paragraphs and list items, as rendered on a database page."""
    prose = parse_markdown_blocks(docs).where(
        col("block_type").isin(*markdown.PROSE_TYPES)
    )
    return _explode_spans(prose, markdown.parse_bold_spans(col("content"))).drop("url")


def render_block_json(docs: DataFrame) -> DataFrame:
    """Split documents into blocks and add the ``block_json`` payload for the page service."""
    return split_blocks(docs).withColumn(
        "block_json", to_compact_json(get(page_blocks(array("source")), 0))
    )


def _explode_grid(blocks: DataFrame, grid: Column) -> DataFrame:
    index_offset = (col("block_type") == "table").cast("int")
    return (
        blocks.select("*", posexplode(grid).alias("row_no", "cells"))
        .select("*", posexplode("cells").alias("column_no", "cell"))
        .withColumns(
            {
                "row_no": col("row_no") + index_offset,
                "column_no": col("column_no") + index_offset,
            }
        )
        .drop("source", "cells")
    )


def _explode_spans(texts: DataFrame, spans: Column) -> DataFrame:
    exploded = texts.select("*", posexplode(spans).alias("span_no", "span")).drop(
        "content"
    )
    return exploded.select("*", "span.*").drop("span")
