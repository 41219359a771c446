"""Restate drift reports affected by late-arriving rows.

Each potentially affected report is computed twice: once as of its deadline and once from all rows. Each version,
keyed by ``reading``, is treated as a branch with two snapshots, so a single regular comparison covers all of them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyhouse.operators.comparison import compare
from tallyhouse.operators.snapshots import (
    PAIR_KEY,
    QUANTITIES,
    SNAPSHOT_KEY,
    calendar_window,
    build_calendar,
)
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.unions import union_by_name
from tallyhouse.sinks import stored_tables

REPORT_DELAY = timedelta(minutes=30)


def restate_reports(
    history: DataFrame, table_dir: str, delay: timedelta = REPORT_DELAY
) -> DataFrame:
    """Write corrections for reports generated ``delay`` after their snapshots, and return the table.

    A product's ``correction`` is ``missed``, ``withdrawn`` or ``revised``; duplicate product codes use the minimum
    change. A rerun overwrites the corrections for all snapshots in ``history``, clearing those that now have none.
    """
    arrival_aggs = F.min("arrived_at").alias("first_arrival"), F.max(
        "arrived_at"
    ).alias("last_arrival")
    calendar = materialize(
        build_calendar(history.groupBy(*SNAPSHOT_KEY).agg(*arrival_aggs)), "calendar"
    )
    as_of_pairs = _build_as_of_pairs(calendar, delay).withColumn(
        "reading", monotonically_increasing_id()
    )
    as_of_pairs = materialize(as_of_pairs, "readings")

    changes = (
        compare(_build_timeline(history, as_of_pairs))
        .where("is_changed")
        .select("reading", "prod_cd", "change")
    )
    reported_vs_final = (
        changes.join(as_of_pairs, "reading")
        .groupBy(*SNAPSHOT_KEY, "prod_cd")
        .agg(
            expr("min(change) FILTER (WHERE deadline IS NOT NULL) AS reported_change"),
            expr("min(change) FILTER (WHERE deadline IS NULL) AS final_change"),
        )
    )
    correction = when(isnull("reported_change"), "missed").when(
        isnull("final_change"), "withdrawn"
    )
    restatements = reported_vs_final.where(
        "NOT reported_change <=> final_change"
    ).withColumn("correction", correction.otherwise("revised"))
    table = stored_tables.restatements(history.sparkSession, table_dir)
    table.replace(restatements, entries=calendar)
    return table.read()


def _build_as_of_pairs(calendar: DataFrame, delay: timedelta) -> DataFrame:
    """For each pair with late rows, return its version as of ``deadline``, if any, and a final one with no deadline."""
    completed_at = greatest("last_arrival", lag("last_arrival").over(calendar_window()))
    pairs = calendar.withColumns(
        {"deadline": col("snapshot_ts") + lit(delay), "completed": completed_at}
    )
    late_pairs = _add_as_of_predecessor(pairs, delay).where(
        "previous_ts IS NOT NULL AND completed > deadline"
    )
    reported_pairs = late_pairs.where(
        "first_arrival <= deadline AND known_ts IS NOT NULL"
    )
    return union_by_name(
        reported_pairs.selectExpr(*SNAPSHOT_KEY, "known_ts AS previous_ts", "deadline"),
        late_pairs.select(*PAIR_KEY),
    )


def _add_as_of_predecessor(calendar: DataFrame, delay: timedelta) -> DataFrame:
    """Add ``known_ts``, the latest earlier snapshot with at least one row received by the report deadline.

    Each snapshot emits an event at the time it becomes visible to reports, which is never before its own timestamp.
    """
    snapshot_ts = col("snapshot_ts")
    visible_from = col("first_arrival") - lit(delay)
    visibility_events = calendar.select(
        "branch_cd",
        greatest(snapshot_ts, visible_from).alias("moment"),
        when(visible_from > snapshot_ts, -1).otherwise(1).alias("turn"),
        snapshot_ts.alias("known_ts"),
    )
    event_window = Window.partitionBy("branch_cd").orderBy("moment", "turn")
    events = union_by_name(
        calendar.withColumns({"moment": snapshot_ts, "turn": lit(0)}), visibility_events
    )
    return events.withColumn("known_ts", F.max("known_ts").over(event_window)).where(
        "turn = 0"
    )


def _build_timeline(history: DataFrame, as_of_pairs: DataFrame) -> Timeline:
    snapshots = as_of_pairs.withColumn(
        "snapshot_ts", explode(array("previous_ts", "snapshot_ts"))
    )
    rows = history.join(snapshots, SNAPSHOT_KEY).where(
        "deadline IS NULL OR arrived_at <= deadline"
    )
    rows = materialize(
        rows.select("reading", "snapshot_ts", "prod_cd", *QUANTITIES), "rows"
    )
    calendar = build_calendar(snapshots.select("reading", "snapshot_ts"), "reading")
    return Timeline.of(
        rows.withColumn("prod_nm", lit(None).cast("string")), calendar, "reading"
    )
