"""Daily job: export each branch's snapshot, then report its drift from the previous snapshot."""

import logging
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.jobs.exports import export_all_branches
from tallyhouse.jobs.reporting import DriftReports
from tallyhouse.operators.comparison import compare
from tallyhouse.operators.drift import SUMMARY_MEASURES
from tallyhouse.operators.snapshots import (
    PAIR_KEY,
    QUANTITIES,
    SNAPSHOT_KEY,
    build_full_calendar,
    filter_flagged_pairs,
)
from tallyhouse.operators.timeline import Timeline
from tallyhouse.settings import (
    DEFAULT_RULES,
    NO_CHANNELS,
    NotificationChannels,
    ReportSettings,
    SiteRules,
)
from tallyhouse.sinks import stored_tables
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.sources.tables import SourceTables

log = logging.getLogger(__name__)


class Mode(StrEnum):
    """The stages to run."""

    EXPORT = "export"
    REPORT = "report"
    BOTH = "both"


def run_daily(
    spark: SparkSession,
    mode: Mode,
    run_time: datetime,
    work_dir: str,
    sources: SourceTables | None = None,
    earlier_history: DataFrame | None = None,
    settings: ReportSettings | None = None,
    channels: NotificationChannels = NO_CHANNELS,
    rules: SiteRules = DEFAULT_RULES,
    page_urls: DataFrame | None = None,
) -> DataFrame | None:
    """Run one or both stages, and return the drift summary per branch if the report stage ran.

    Snapshots are stored in ``<work_dir>/history``; ``earlier_history`` supplies those that predate that table. Mode
    ``both`` skips an export that is already complete, so a restarted run resumes at the report stage. Mode
    ``report`` uses the latest complete export as of ``run_time``, so it can be scheduled later than the export.
    Alerts link to the pages in ``page_urls``; see ``DriftReports.queue_alerts``.
    """
    mode = Mode(mode)
    settings = settings or ReportSettings(run_time)
    history = stored_tables.exported_snapshots(spark, f"{work_dir}/history")
    latest_export_time = _get_latest_export_time(history, run_time)
    if mode is Mode.REPORT:
        run_time = latest_export_time or run_time
    elif mode is Mode.BOTH and latest_export_time == run_time:
        log.info("The snapshots of %s are complete; resuming at the report.", run_time)
    elif sources is None:
        raise ValueError("An export needs the source tables.")
    else:
        export_all_branches(sources, run_time, history.path, rules)
    if mode is Mode.EXPORT:
        return None

    timeline = _build_timeline(history, earlier_history, run_time)
    drift_reports = DriftReports.build(
        compare(timeline), timeline.pairs, "branch_cd", settings
    )
    drift_reports.deliver(work_dir, channels, page_urls)
    return drift_reports.summary.select(*PAIR_KEY, *SUMMARY_MEASURES)


def _get_latest_export_time(history: KeyedTable, run_time: datetime) -> datetime | None:
    if not history.exists():
        return None
    return (
        history.entries()
        .where(col("snapshot_ts") <= timestamp_ntz_lit(run_time))
        .select(F.max("snapshot_ts"))
        .first()[0]
    )


def _build_timeline(
    history: KeyedTable, earlier_history: DataFrame | None, run_time: datetime
) -> Timeline:
    """Build a timeline of the run's complete snapshots and their predecessors."""
    run_ts = timestamp_ntz_lit(run_time)
    snapshot_ts = col("snapshot_ts")
    columns = [*SNAPSHOT_KEY, "prod_cd", "prod_nm", *QUANTITIES]
    rows = history.read().select(*columns)
    snapshots = history.entries().select(*SNAPSHOT_KEY).where(snapshot_ts <= run_ts)
    if earlier_history is not None:
        earlier_history = earlier_history.where(snapshot_ts < run_ts)
        # If a snapshot exists in both tables, use only the rows from the stored history.
        rows = rows.unionByName(
            earlier_history.join(snapshots, SNAPSHOT_KEY, "left_anti").select(*columns)
        )
        snapshots = snapshots.unionByName(earlier_history.select(*SNAPSHOT_KEY))
    return Timeline.chosen(
        rows,
        filter_flagged_pairs(
            build_full_calendar(snapshots).withColumn("is_new", snapshot_ts == run_ts),
            "is_new",
        ),
    )
