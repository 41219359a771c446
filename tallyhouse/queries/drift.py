"""Queries that score the snapshot history, compare snapshots and report drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.accuracy import analysis_accuracy
from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.jobs import history_tables, reporting
from tallyhouse.jobs.exports import export_active_stock
from tallyhouse.jobs.restatements import restate_reports
from tallyhouse.operators import drift, reports, snapshots
from tallyhouse.operators.comparison import (
    SIDE_VALUES,
    compare,
    compare_history,
    compare_latest,
)
from tallyhouse.operators.snapshots import PAIR_KEY, SNAPSHOT_KEY
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.copies import expand_duplicates
from tallyhouse.plans.scratch import materialize, new_scratch_path
from tallyhouse.queries.parameters import (
    MONTH_START,
    PREVIOUS_MONTH_START,
    REPORT_SETTINGS,
)
from tallyhouse.sources.tables import read_history

_CHANGE_COLUMNS = [
    "prod_cd",
    "prod_nm",
    "accuracy_yesterday",
    "accuracy_today",
    "change",
]


def accuracy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history row's accuracy using both the export and the analysis formula."""
    return snapshots.score_rows(read_history(spark, data_dir)).select(
        *SNAPSHOT_KEY,
        "prod_cd",
        "cms_qty",
        "physical_qty",
        "accuracy",
        analysis_accuracy().alias("analysis_accuracy")
    )


def snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each snapshot with the previous snapshot of the same branch."""
    return snapshots.describe_pairs(read_history(spark, data_dir))


def snapshot_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's two latest snapshots by product."""
    value_cols = [*SIDE_VALUES, "physical_yesterday", "physical_today"]
    diff_cols = ["change", "change_abs", "cms_diff", "physical_diff", "is_changed"]
    comparison = expand_duplicates(compare_latest(read_history(spark, data_dir)))
    return comparison.select(
        *PAIR_KEY, "prod_cd", "prod_nm", "prod_nm_yesterday", *value_cols, *diff_cols
    )


def changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that drifted between each branch's two latest snapshots, ranked by absolute change."""
    changes = drift.materialize_changes(
        compare_latest(read_history(spark, data_dir)), ["branch_cd"]
    )
    return drift.rank_changes(changes, ["branch_cd"]).select(
        "branch_cd",
        "rank_no",
        "direction",
        "direction_rank",
        *_CHANGE_COLUMNS,
        "change_abs",
        "cms_diff",
        "physical_diff"
    )


def as_of_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that drifted between two month-end snapshots."""
    history = read_history(spark, data_dir)
    month_ends = Timeline.chosen(
        history,
        snapshots.build_calendar_as_of(history, PREVIOUS_MONTH_START, MONTH_START),
    )
    return drift.filter_changed_rows(compare(month_ends)).select(
        *PAIR_KEY, *_CHANGE_COLUMNS, "cms_diff", "physical_diff"
    )


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, direction and magnitude of product changes for each snapshot pair."""
    comparison = compare_history(read_history(spark, data_dir))
    return drift.summarize_drift(comparison, PAIR_KEY).select(
        *PAIR_KEY, *drift.SUMMARY_MEASURES
    )


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the drifted products for every snapshot pair."""
    drift_df = history_tables.replay_drift(
        read_history(spark, data_dir), new_scratch_path(spark, "drift")
    )
    return drift_df.drop("snapshot_month")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each drifted product as a numbered row of its report table."""
    comparison = compare_history(read_history(spark, data_dir)).drop("prod_nm")
    return reports.render_report_lines(
        drift.materialize_changes(comparison, SNAPSHOT_KEY),
        SNAPSHOT_KEY,
        REPORT_SETTINGS,
    )


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the report's overview section for each snapshot pair."""
    summary = drift.summarize_drift(
        compare_history(read_history(spark, data_dir)), SNAPSHOT_KEY
    )
    return reports.render_report_overviews(summary, REPORT_SETTINGS).select(
        *SNAPSHOT_KEY, "overview"
    )


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Markdown report for each snapshot pair and return the reports without their footers."""
    history = read_history(spark, data_dir)
    saved_reports = reporting.save_history_reports(
        history, new_scratch_path(spark, "reports"), REPORT_SETTINGS
    )
    return reports.assemble_report_bodies(saved_reports.sheets, SNAPSHOT_KEY)


def report_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write restatements for reports affected by late-arriving rows."""
    return restate_reports(
        read_history(spark, data_dir), new_scratch_path(spark, "restatements")
    )


def change_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each branch's latest drift as a CSV report and read it back."""
    return reporting.export_change_reports(
        read_history(spark, data_dir), new_scratch_path(spark, "reports")
    )


def active_stock_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active products in each branch's latest snapshot."""
    stock_view = snapshots.get_latest_snapshot_rows(read_history(spark, data_dir))
    return export_active_stock(stock_view, new_scratch_path(spark, "active-stock"))


def current_stock_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a current-stock table with each branch's previous snapshot, merge the latest, and return the merge actions."""
    history = read_history(spark, data_dir)
    table_dir = new_scratch_path(spark, "current-stock")
    latest_calendar = materialize(snapshots.build_latest_calendar(history), "calendar")
    recent_rows = materialize(
        snapshots.filter_to_snapshots(history, latest_calendar), "recent-rows"
    )
    previous_rows = recent_rows.join(
        latest_calendar.where("next_ts IS NOT NULL"), SNAPSHOT_KEY, "left_semi"
    )
    history_tables.merge_current_stock(previous_rows, table_dir)
    return history_tables.merge_current_stock(recent_rows, table_dir)


def stock_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the closed months into validity periods (SCD Type 2), then load the current month incrementally."""
    history = read_history(spark, data_dir)
    table_dir = new_scratch_path(spark, "stock-versions")
    is_current_month = col("snapshot_ts") >= timestamp_ntz_lit(MONTH_START)
    history_tables.extend_stock_versions(history.where(~is_current_month), table_dir)
    return history_tables.extend_stock_versions(
        history.where(is_current_month), table_dir
    )
