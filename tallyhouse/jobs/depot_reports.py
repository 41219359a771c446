"""Drift reports for depots, which deliver their snapshots as CSV files."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tallyhouse.jobs.archive import record_skipped_depots
from tallyhouse.jobs.reporting import DriftReports
from tallyhouse.operators.comparison import compare_scored
from tallyhouse.operators.drift import filter_changed_rows
from tallyhouse.operators.file_catalog import (
    list_depots,
    is_in_search_scope,
    get_latest_files,
    get_lookback_months,
)
from tallyhouse.operators.snapshot_files import (
    summarize_file_statuses,
    inspect_snapshots,
    load_records,
)
from tallyhouse.operators.snapshots import build_calendar
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.unions import union_by_name
from tallyhouse.settings import NO_CHANNELS, NotificationChannels, ReportSettings
from tallyhouse.sinks import stored_tables
from tallyhouse.sinks.csv_files import CHANGE_REPORT_HEADERS
from tallyhouse.sources.file_tree import read_snapshot_tree, list_top_level_entries

# Recency ranks of the two files in a snapshot pair.
TODAY, YESTERDAY = 1, 2


def report_depot_folders(
    spark: SparkSession,
    root: str,
    run_date: date,
    output_dir: str,
    settings: ReportSettings,
    channels: NotificationChannels = NO_CHANNELS,
    page_urls: DataFrame | None = None,
) -> DataFrame:
    """Call ``run_depot_reports`` on a tree with one directory per depot, never listing months outside the lookback."""
    files = read_snapshot_tree(
        spark,
        root,
        within=[f"*/{name}" for name in (*get_lookback_months(run_date), "Stock*.csv")],
    )
    depots = list_top_level_entries(spark, root).toDF("depot")
    return run_depot_reports(
        files, run_date, output_dir, settings, channels, page_urls, depots
    )


def run_depot_reports(
    files: DataFrame,
    run_date: date,
    output_dir: str,
    settings: ReportSettings,
    channels: NotificationChannels = NO_CHANNELS,
    page_urls: DataFrame | None = None,
    depots: DataFrame | None = None,
) -> DataFrame:
    """Compare each depot's two latest files, save the reports, queue notifications and return the changed products.

    ``files`` is the ``snapshot_files`` table or the output of ``read_snapshot_tree``. ``depots`` defaults to all depots
    with at least one file. A depot with fewer than two files, or an invalid one among its latest two, is recorded in
    ``<output_dir>/skipped_depots``, because falling back to an older file would compare the wrong days.
    """
    latest_files = files.where(is_in_search_scope(run_date)).join(
        get_latest_files(files, run_date), "file_path"
    )
    inspected = materialize(inspect_snapshots(latest_files), "files")
    depots = _validate_depots(
        list_depots(files) if depots is None else depots,
        summarize_file_statuses(inspected),
    )
    depots = materialize(depots, "depots")
    pairs = depots.where("reason IS NULL").drop("reason")
    timeline, _ = run_concurrently(
        files.sparkSession,
        lambda: _build_timeline(inspected, pairs),
        lambda: record_skipped_depots(depots, run_date, f"{output_dir}/skipped_depots"),
    )
    drift_reports = DriftReports.build(
        compare_scored(timeline), pairs, "depot", settings
    )
    drift_reports.deliver(output_dir, channels, page_urls)
    return filter_changed_rows(drift_reports.changes).select(
        "depot",
        col("snapshot_ts").cast("date").alias("report_date"),
        *CHANGE_REPORT_HEADERS,
    )


def replay_depot_drift(spark: SparkSession, history_dir: str) -> DataFrame:
    """Return the changed products for each pair of consecutive snapshots loaded by ``archive.backfill_history``."""
    history = stored_tables.depot_snapshots(spark, history_dir)
    # Build the calendar from the table's entries, which also include empty snapshots.
    rows = history.read()
    calendar = materialize(build_calendar(history.entries(), "depot"), "calendar")
    comparison = compare_scored(Timeline.of(rows, calendar, "depot"))
    return filter_changed_rows(comparison).select(
        "depot", "snapshot_ts", "previous_ts", *CHANGE_REPORT_HEADERS
    )


def _validate_depots(depots: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each depot with its snapshot pair's timestamps, and a skip ``reason`` if it has no valid pair."""

    def value_at_rank(recency: int, col_name: str) -> Column:
        return F.max(when(col("recency") == recency, col(col_name)))

    per_depot = (
        union_by_name(depots, statuses)
        .groupBy("depot")
        .agg(
            value_at_rank(TODAY, "snapshot_ts").alias("snapshot_ts"),
            value_at_rank(YESTERDAY, "snapshot_ts").alias("previous_ts"),
            value_at_rank(TODAY, "label").alias("label"),
            value_at_rank(TODAY, "status").alias("today"),
            value_at_rank(YESTERDAY, "status").alias("yesterday"),
        )
    )
    reason = (
        when(col("yesterday").isNull(), "fewer_than_two_files")
        .when(col("today") != "ok", concat(lit("today_"), "today"))
        .when(col("yesterday") != "ok", concat(lit("yesterday_"), "yesterday"))
    )
    return per_depot.withColumn("reason", reason).drop("today", "yesterday")


def _build_timeline(inspected: DataFrame, pairs: DataFrame) -> Timeline:
    """Build a timeline that identifies snapshots by recency rank, since two files may share a timestamp."""
    today = pairs.selectExpr(
        "depot", f"{TODAY} AS recency", "snapshot_ts", "previous_ts"
    )
    yesterday = pairs.selectExpr(
        "depot",
        f"{YESTERDAY} AS recency",
        "snapshot_ts AS next_ts",
        "previous_ts AS snapshot_ts",
    )
    calendar = today.unionByName(yesterday, allowMissingColumns=True).withColumn(
        "snapshot_no", -col("recency")
    )
    return Timeline.of(
        load_records(inspected, "depot", "recency"),
        calendar,
        "depot",
        snapshot_id="recency",
    )
