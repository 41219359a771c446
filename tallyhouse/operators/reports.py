"""Render the Markdown drift report for a snapshot pair.

A report lists every changed product, so its length is unbounded. It is therefore stored as *sheets*: rows that each
hold a bounded chunk of its text, which sinks can write without building the whole report as a single value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, floor, lit, when

from tallyhouse.functions.accuracy import mean_score, zero_if_null
from tallyhouse.functions.text import render_template, empty_if_null
from tallyhouse.functions.times import minute_label
from tallyhouse.operators.drift import change_direction
from tallyhouse.plans.copies import duplicate_count, expand_duplicates
from tallyhouse.plans.ranking import add_preceding_totals
from tallyhouse.settings import ReportSettings

# Report text templates.
PAGE_TITLE_TEMPLATE = "{prefix}재고 일치율 변동 분석 ({day})"
OVERVIEW_TEMPLATE = (
    "# {prefix}📊 재고 일치율 변동 분석 리포트\n\n"
    "**기준일:** {label}  \n"
    "**생성일시:** {generated_at}\n\n"
    "---\n\n"
    "## 📈 개요\n\n"
    "| 지표 | 값 |\n"
    "|------|-----|\n"
    "| 총 상품 수 | {total}개 |\n"
    "| 변동 상품 | {changed}개 |\n"
    "| 변동 비율 | {changed_pct:0.0}% |\n"
    "| 평균 변동폭 | {mean_change:0.00}% |\n"
    "| 최대 변동 | {max_change:0.00}% |\n"
    "| 최소 변동 | {min_change:0.00}% |\n\n"
    "---\n\n"
    "## 🔄 변동 분석\n\n"
    "### 변동 방향\n"
    "- **증가** (일치율 상승): {increased}개\n"
    "- **감소** (일치율 하락): {decreased}개"
)
NO_CHANGES_MESSAGE = "\n\n\n✅ **변동 상품 없음** - 재고가 정상입니다.\n\n"
DETAILS_HEADING = "\n\n## ⚠️ 변동 상품 상세\n\n"
INCREASES_HEADING = "### 📈 일치율 증가 ({increased}개)\n\n"
DECREASES_HEADING = "### 📉 일치율 감소 ({decreased}개)\n\n"
TABLE_HEADER = (
    "| No | 상품코드 | 일치율(어제) | 일치율(오늘) | 변동 | CMS재고 | CMS변동 | WMS수량 | WMS변동 |\n"
    "|---:|:---------|-------------:|-------------:|-----:|--------:|--------:|--------:|--------:|\n"
)
TABLE_LINE_TEMPLATE = (
    "| {rank_no} | **[{code}]({url}{code})** "
    "| {accuracy_yesterday:0.0}% | {accuracy_today:0.0}% | {change:+0.0;-0.0}% "
    "| {cms_qty_today:0} | {cms_diff:+0;-0} | {physical_today:0} | {physical_diff:+0;-0} |"
)
REPORT_FOOTER = (
    "\n---\n\n"
    "## 💡 해석\n\n"
    "일치율은 장부 재고와 실물 재고(창고 + 대기) 가운데 작은 쪽을 큰 쪽으로 나눈 백분율입니다.\n"
    "두 재고가 같은 양만큼 움직인 상품은 싣지 않았습니다. 큰 변동은 대개 아래 가운데 하나에서 옵니다.\n\n"
    "- 한쪽 시스템에만 기록된 입출고\n"
    "- 실사 결과의 반영\n"
    "- 시스템 사이의 동기화 실패\n"
    "- 반품 또는 주문 취소\n\n"
    "---\n\n"
    "## 📝 다음 조치\n\n"
    "1. 표의 맨 위 상품부터 살펴봅니다.\n"
    "2. 입출고 기록과 맞추어 보고 원인을 찾습니다.\n"
    "3. 차이가 사실이면 재고를 바로잡습니다.\n"
    "4. 다음 리포트에서 일치율이 돌아왔는지 봅니다.\n"
)

PLACEHOLDER_LINE = "| <every {direction}> |\n"
LINE_SORT_COLUMNS = [
    "prod_cd",
    "accuracy_today",
    "cms_qty_today",
    "cms_diff",
    "physical_today",
    "physical_diff",
]


def render_report_overviews(summary: DataFrame, settings: ReportSettings) -> DataFrame:
    """Add each pair's ``overview``. If a ``label`` column exists, it is shown instead of the snapshot timestamp."""
    overview = render_template(
        OVERVIEW_TEMPLATE,
        prefix=settings.title_prefix,
        label=(
            col("label")
            if "label" in summary.columns
            else minute_label(col("snapshot_ts"))
        ),
        generated_at=f"{settings.generated_at:%Y-%m-%d %H:%M:%S}",
        mean_change=zero_if_null(mean_score(col("change_tenths"), col("changed"))),
    )
    return summary.withColumn("overview", overview)


def render_report_lines(
    changes: DataFrame,
    by: Sequence[str],
    settings: ReportSettings,
    most_changes: int | None = None,
) -> DataFrame:
    """Rank each pair's materialized changes per direction, largest first, and render each as a table ``line``.

    Pass ``most_changes``, an upper bound on the number of changes per pair, to avoid counting them.
    """
    with_offsets = add_preceding_totals(
        changes.withColumn("direction", change_direction()),
        by=[*by, "direction"],
        order=[-col("change_abs"), *LINE_SORT_COLUMNS],
        weights={"rank_no": duplicate_count(changes)},
        largest_group=most_changes,
    )
    ranked = expand_duplicates(
        with_offsets.withColumn("rank_no", col("rank_no") + 1), count_up="rank_no"
    )
    line = render_template(
        TABLE_LINE_TEMPLATE, code=empty_if_null("prod_cd"), url=settings.product_url
    )
    return ranked.select(*by, "direction", "rank_no", "prod_cd", line.alias("line"))


def chunk_lines(
    lines: DataFrame, by: Sequence[str], settings: ReportSettings
) -> DataFrame:
    """Concatenate each table's lines into chunks of up to ``lines_per_sheet``, each starting at ``first_rank``."""
    chunk_no = floor((col("rank_no") - 1) / settings.lines_per_sheet)
    return lines.groupBy(
        *by, "direction", (chunk_no * settings.lines_per_sheet + 1).alias("first_rank")
    ).agg(
        count("*").alias("line_count"),
        expr(r"listagg(line || '\n') WITHIN GROUP (ORDER BY rank_no)").alias("lines"),
    )


def build_report_sheets(
    overviews: DataFrame, chunks: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Build one or more sheets per report, sequenced by ``line_no``, each with a ``line_count``.

    Concatenating each sheet's ``body`` and ``closing`` in order gives the report. Only the last has a ``closing``.
    """
    is_increase = col("direction") == "increase"
    first_rank = col("first_rank")
    line_no = first_rank + when(is_increase, 0).otherwise(col("increased"))
    table_length = when(is_increase, col("increased")).otherwise(col("decreased"))
    heading = when(
        is_increase, render_template(INCREASES_HEADING + TABLE_HEADER)
    ).otherwise(render_template(DECREASES_HEADING + TABLE_HEADER))
    body = concat_ws(
        "",
        when(line_no == 1, render_template("{overview}" + DETAILS_HEADING)),
        when(first_rank == 1, heading),
        "lines",
        when(first_rank + col("line_count") > table_length, "\n"),
    )
    change_sheets = chunks.join(overviews, list(by)).select(
        *by,
        line_no.alias("line_no"),
        "line_count",
        body.alias("body"),
        when(line_no + col("line_count") > col("changed"), REPORT_FOOTER)
        .otherwise("")
        .alias("closing"),
    )
    no_change_sheets = overviews.where("changed = 0").select(
        *by,
        lit(1).alias("line_no"),
        lit(0).alias("line_count"),
        render_template("{overview}" + NO_CHANGES_MESSAGE).alias("body"),
        lit(REPORT_FOOTER).alias("closing"),
    )
    return change_sheets.unionByName(no_change_sheets)


def build_report_outline() -> Column:
    """Build a bounded-length report for a pair with changes, using ``PLACEHOLDER_LINE`` for each table's rows."""
    tables = [
        when(
            col(f"{direction}d") > 0,
            render_template(
                heading + TABLE_HEADER + PLACEHOLDER_LINE + "\n", direction=direction
            ),
        )
        for direction, heading in (
            ("increase", INCREASES_HEADING),
            ("decrease", DECREASES_HEADING),
        )
    ]
    return concat_ws("", "overview", lit(DETAILS_HEADING), *tables, lit(REPORT_FOOTER))


def assemble_report_bodies(sheets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Concatenate each report, without its footer, into a single value for display. Spark limits a value to 2 GB."""
    return sheets.groupBy(*by).agg(
        F.sum("line_count").alias("detail_count"),
        expr("listagg(body) WITHIN GROUP (ORDER BY line_no)").alias("report_body"),
    )
