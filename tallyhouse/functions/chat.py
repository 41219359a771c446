"""Column expressions that format reports as chat digests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    regexp_replace,
    split,
    transform,
    when,
)

from tallyhouse.functions.markdown import (
    extract_enclosed_cells,
    heading_text,
    normalize_line_endings,
)
from tallyhouse.functions.text import (
    render_template,
    strip,
    replace_literal,
    remove_prefix,
)

# Chat message text: the marker of the last report section to include, the divider, and the page link footer.
DIRECTION_MARKER = "변동 방향"
DIVIDER = "━" * 18
PAGE_LINK_TEMPLATE = "\n\n" + DIVIDER + "\n📄 *전체 리포트 보기*\n{url}"


def build_chat_digest(report: Column, marker: str = DIRECTION_MARKER) -> Column:
    """Truncate the report after the section containing ``marker`` and convert it to chat markup."""
    lines = split(_truncate_after_section(normalize_line_endings(report), marker), "\n")
    return strip(array_join(transform(lines, _format_chat_line), "\n"))


def with_page_link(digest: Column, url: Column) -> Column:
    """Append a link to the full report to the digest, unless ``url`` is null or empty."""
    return concat(
        digest,
        when(url != "", render_template(PAGE_LINK_TEMPLATE, url=url)).otherwise(""),
    )


def _truncate_after_section(text: Column, marker: str) -> Column:
    # The atomic group commits to the first marker, so text without a later heading is scanned only once.
    return regexp_replace(text, rf"(?s)\A((?>.*?\Q{marker}\E).*?)\n##.*+", "$1")


def _format_chat_line(line: Column) -> Column:
    """Convert a line to chat markup. Table separators become null, which ``array_join`` skips."""
    stripped = strip(line)
    cells = array_join(extract_enclosed_cells(line), " | ")
    table_row = when(
        ~stripped.rlike(r"\A\| ?---"), render_template("  {cells}", cells=cells)
    )
    return (
        when(stripped == "", "")
        .when(stripped == "---", "\n" + DIVIDER)
        .when(stripped.startswith("|"), table_row)
        .when(
            stripped.startswith("- "),
            render_template(
                "  • {item}",
                item=replace_literal(remove_prefix(stripped, "- "), "**", "*"),
            ),
        )
        .when(
            line.startswith("# "),
            render_template("*{title}*\n", title=heading_text(line)),
        )
        .when(
            line.rlike(r"\A#{2,3} "),
            render_template("\n*{title}*", title=heading_text(line)),
        )
        .otherwise(replace_literal(line, "**", "*"))
    )
