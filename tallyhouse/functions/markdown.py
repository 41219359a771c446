"""Column expressions that parse stock report Markdown into blocks, table cells and inline spans."""

import functools
import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    flatten,
    get,
    instr,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tallyhouse.functions.text import (
    HORIZONTAL_WHITESPACE,
    LINE_BREAK_CHARS,
    WHITESPACE_CLASS,
    strip,
    replace_literal,
    remove_prefix,
)

HEADING_TYPES = ("heading_1", "heading_2", "heading_3")
PROSE_TYPES = ("bulleted_list_item", "numbered_list_item", "paragraph")

_PIPE_LINE = rf"[{HORIZONTAL_WHITESPACE}]*+\|[^\n]*+"
_SEPARATOR_LINE = r"(?=[^\n]*\|---)[^\n]++"
_TABLE = rf"{_PIPE_LINE}\n{_SEPARATOR_LINE}(?:\n{_PIPE_LINE})*+"
_NON_BLANK_LINE = rf"[{HORIZONTAL_WHITESPACE}]*+[^\n]++"
_BLOCK = rf"(?md)^(?:{_TABLE}|{_NON_BLANK_LINE})"
# Match the stripped text between two pipes. The first pattern skips empty cells; the second keeps them.
_NON_BLANK_CELL = rf"(?U)[^|{WHITESPACE_CLASS}](?:[^|]*[^|{WHITESPACE_CLASS}])?"
_ENCLOSED_CELL = rf"(?U)\|[{WHITESPACE_CLASS}]*+((?:[^|]*[^|{WHITESPACE_CLASS}])?+)[{WHITESPACE_CLASS}]*+(?=\|)"

# Line break characters never occur within a line, so they are safe sentinels for brackets; see ``_mask_brackets``.
_OPENS_NOTHING, _OPENS_UNSTARRED, _CLOSES_UNSTARRED, _CLOSES_STARRED = (
    "\x0c\x1c\x1d\x1e"
)
_SHORT_LINE_BYTES = 500

_LINK_SUFFIX = r"([^\]]++)\]\(([^)]++)\)"
_LINK = rf"\[{_LINK_SUFFIX}"
_BOLD = rf"\*\*(?:{_LINK}|[^*]++)\*\*"
_MARKUP = rf"{_BOLD}|[\[{_OPENS_UNSTARRED}]{_LINK_SUFFIX}"
_PLAIN = rf"(?:[^*\[{_OPENS_UNSTARRED}]++|(?!{_MARKUP})[*\[{_OPENS_UNSTARRED}])++"


def normalize_line_endings(text: Column) -> Column:
    """Convert all line endings to LF."""
    return regexp_replace(
        replace_literal(text, "\r\n", "\n"),
        f"[{LINE_BREAK_CHARS.removeprefix('\n')}]",
        "\n",
    )


def split_blocks(markdown: Column) -> Column:
    """Split Markdown into raw blocks in document order. A block is a whole table or any other non-blank line."""
    return regexp_extract_all(normalize_line_endings(markdown), lit(_BLOCK), 0)


@functools.cache
def _leading_digit_pattern() -> str:
    # Superscripts and circled numbers count as digits but are not in the Unicode decimal digit category.
    extra_digits = "".join(
        char
        for char in filter(str.isdigit, map(chr, range(sys.maxunicode)))
        if not char.isdecimal()
    )
    return rf"\A[\p{{Nd}}{extra_digits}]"


def block_type(block: Column) -> Column:
    """Classify a block from ``split_blocks``. Only tables span multiple lines."""
    stripped = strip(block)
    return (
        when(block.contains("\n"), "table")
        .when(block.rlike(r"\A#{1,3} "), concat(lit("heading_"), instr(block, " ") - 1))
        .when(stripped == "---", "divider")
        .when(stripped.startswith("- "), "bulleted_list_item")
        .when(
            block.contains(". ") & stripped.rlike(_leading_digit_pattern()),
            "numbered_list_item",
        )
        .otherwise("paragraph")
    )


def heading_text(line: Column) -> Column:
    """Return a heading's text without its ``#`` prefix and surrounding whitespace."""
    return strip(substr(line, instr(line, " ")))


def block_content(block: Column, kind: Column) -> Column:
    """Return a block's text without its marker, or null for dividers and tables."""
    return (
        when(kind == "paragraph", block)
        .when(kind.isin(*HEADING_TYPES), heading_text(block))
        .when(kind == "bulleted_list_item", remove_prefix(strip(block), "- "))
        .when(kind == "numbered_list_item", regexp_extract(strip(block), r"\. (.*)", 1))
    )


def parse_table_rows(block: Column) -> Column:
    """Parse a table into arrays of cells, header first, truncating or padding each row to the header's width.

    Empty cells are dropped, so later ones shift left. The separator and body lines without cells are skipped.
    """
    lines = transform(
        split(block, "\n"),
        lambda line: regexp_extract_all(line, lit(_NON_BLANK_CELL), 0),
    )
    ragged_rows = F.filter(
        lines, lambda cells, index: (index == 0) | ((index > 1) & (size(cells) > 0))
    )
    # The single-element array binds the rows to a lambda variable, so the table is not reparsed for every row.
    return flatten(transform(array(ragged_rows), _fit_to_header))


def extract_enclosed_cells(line: Column) -> Column:
    """Extract the stripped cells between adjacent pipes, including empty ones."""
    return regexp_extract_all(line, lit(_ENCLOSED_CELL), 1)


def _fit_to_header(rows: Column) -> Column:
    header = get(rows, 0)
    return transform(
        rows,
        lambda cells: transform(
            header, lambda _, index: coalesce(get(cells, index), lit(""))
        ),
    )


def plain_span(text: Column) -> Column:
    """Build a span with no link or emphasis."""
    return _span(text, lit(None).cast("string"), lit(False))


def _span(content: Column, url: Column, bold: Column) -> Column:
    return struct(content.alias("content"), url.alias("url"), bold.alias("bold"))


def parse_rich_spans(text: Column) -> Column:
    """Parse a line into (``content``, ``url``, ``bold``) spans for links, bold links, bold text and plain text."""

    def tokenize(line: Column) -> Column:
        return regexp_extract_all(line, lit(f"{_MARKUP}|{_PLAIN}"), 0)

    def unmask_brackets(token: Column) -> Column:
        return translate(token, _OPENS_NOTHING + _OPENS_UNSTARRED, "[[")

    is_short = octet_length(text) <= _SHORT_LINE_BYTES
    tokens = when(is_short, tokenize(text)).otherwise(
        transform(tokenize(_mask_brackets(text)), unmask_brackets)
    )
    may_have_markup = text.contains("**") | text.contains("](")
    return when(may_have_markup, transform(tokens, _token_span)).otherwise(
        array(plain_span(text))
    )


def _mask_brackets(line: Column) -> Column:
    """Mask each ``[`` that opens no link, or opens a link not followed by ``**``, in two linear passes.

    Without masking, the regex would scan from every such bracket to the same distant ``]`` or ``)`` before failing.
    """

    def mask_closing_brackets(segment: Column) -> Column:
        replacement = when(segment.endswith(")**"), _CLOSES_STARRED)
        replacement = replacement.when(
            segment.endswith(")"), _CLOSES_UNSTARRED
        ).otherwise("]")
        return regexp_replace(segment, lit(r"\](?=\([^)])"), replacement)

    def mask_opening_brackets(segment: Column) -> Column:
        non_bold_segment = translate(
            segment, f"[{_CLOSES_UNSTARRED}", f"{_OPENS_UNSTARRED}]"
        )
        return (
            when(
                segment.endswith(_CLOSES_STARRED),
                replace_literal(segment, _CLOSES_STARRED, "]"),
            )
            .when(segment.endswith(_CLOSES_UNSTARRED), non_bold_segment)
            .otherwise(replace_literal(segment, "[", _OPENS_NOTHING))
        )

    def transform_segments(
        text: Column, pattern: str, mask_fn: Callable[[Column], Column]
    ) -> Column:
        return array_join(
            transform(regexp_extract_all(text, lit(pattern), 0), mask_fn), ""
        )

    masked = transform_segments(
        line, r"[^)]*+(?:\)(?:\*\*)?+)?+", mask_closing_brackets
    )
    return transform_segments(
        masked,
        rf"(?s)[^\]{_CLOSES_STARRED}{_CLOSES_UNSTARRED}]*+.?+",
        mask_opening_brackets,
    )


def _token_span(token: Column) -> Column:
    link_span = _span(
        regexp_extract(token, _LINK, 1),
        regexp_extract(token, _LINK, 2),
        token.startswith("*"),
    )
    bold_span = _span(btrim(token, lit("*")), lit(None).cast("string"), lit(True))
    return (
        when(token.rlike(rf"\A(\*\*|){_LINK}\1\z"), link_span)
        .when(token.rlike(rf"\A{_BOLD}\z"), bold_span)
        .otherwise(plain_span(token))
    )


def has_only_markers(text: Column) -> Column:
    """Return whether the text is empty or consists only of ``**`` markers."""
    return text.rlike(r"\A(?:\*\*)*+\z")


def parse_bold_spans(text: Column) -> Column:
    """Parse spans for pages without links. Each ``**`` toggles bold; marker-only input is kept as plain text."""
    null_url = lit(None).cast("string")
    spans = transform(
        split(text, r"\*\*"),
        lambda segment, index: _span(segment, null_url, index % 2 == 1),
    )
    non_empty_spans = F.filter(spans, lambda span: span["content"] != "")
    return when(has_only_markers(text), array(plain_span(text))).otherwise(
        non_empty_spans
    )
