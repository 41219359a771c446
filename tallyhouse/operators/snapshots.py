"""Order and select snapshots. A snapshot is a branch's full stock list, so a product's absence is meaningful.

A *calendar* has one row per snapshot: its ``snapshot_no`` within the branch, and the ``previous_ts`` and ``next_ts``
of the snapshots it is compared with. It is much smaller than the history, so all time ordering is done on it.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    row_number,
    when,
)

from tallyhouse.functions.accuracy import export_accuracy, export_physical_qty
from tallyhouse.functions.times import elapsed, timestamp_ntz_lit
from tallyhouse.plans.scratch import materialize

SNAPSHOT_KEY = ["branch_cd", "snapshot_ts"]
PAIR_KEY = [*SNAPSHOT_KEY, "previous_ts"]
QUANTITIES = ["cms_qty", "wms_qty", "waiting_qty"]

# Maximum number of distinct timestamps to push down as literals in a scan filter.
MAX_PUSHDOWN_TIMESTAMPS = 2_000


def score_rows(history: DataFrame) -> DataFrame:
    """Add ``physical_qty`` and ``accuracy`` using the export formulas."""
    return history.withColumns(
        {"physical_qty": export_physical_qty(), "accuracy": export_accuracy()}
    )


def calendar_window(partition_column: str = "branch_cd") -> WindowSpec:
    """Return a time-ordered window over a branch's or depot's snapshots, for tables with one row per snapshot."""
    return Window.partitionBy(partition_column).orderBy("snapshot_ts")


def build_calendar(
    snapshots: DataFrame, partition_column: str = "branch_cd"
) -> DataFrame:
    """Build a calendar from a table with one row per snapshot. Other columns pass through."""
    window = calendar_window(partition_column)
    return snapshots.withColumns(
        {
            "snapshot_no": row_number().over(window),
            "previous_ts": lag("snapshot_ts").over(window),
            "next_ts": lead("snapshot_ts").over(window),
        }
    )


def build_full_calendar(history: DataFrame) -> DataFrame:
    """Build a calendar of all snapshots."""
    return build_calendar(history.select(*SNAPSHOT_KEY).distinct())


def build_latest_calendar(history: DataFrame) -> DataFrame:
    """Build a calendar of each branch's two latest snapshots, regardless of the time between them."""
    recency_window = Window.partitionBy("branch_cd").orderBy(desc("snapshot_ts"))
    snapshots = (
        history.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("recency", row_number().over(recency_window))
    )
    return build_calendar(snapshots.where("recency <= 2").drop("recency"))


def build_calendar_as_of(history: DataFrame, *cutoffs: datetime) -> DataFrame:
    """Build a calendar of each branch's latest snapshot strictly before each cutoff."""
    snapshot_ts = col("snapshot_ts")
    as_of_timestamps = array(
        *[
            F.max(when(snapshot_ts < timestamp_ntz_lit(cutoff), snapshot_ts))
            for cutoff in cutoffs
        ]
    )
    per_branch = history.groupBy("branch_cd").agg(
        array_distinct(as_of_timestamps).alias("in_force")
    )
    return build_calendar(
        per_branch.select(
            "branch_cd", explode("in_force").alias("snapshot_ts")
        ).dropna()
    )


def filter_flagged_pairs(calendar: DataFrame, flag_column: str) -> DataFrame:
    """Filter a calendar to the pairs in which ``flag_column`` is true for either snapshot."""
    window = calendar_window()
    adjacent_timestamps = {
        "previous_ts": when(
            col(flag_column) | lag(flag_column).over(window), col("previous_ts")
        ),
        "next_ts": when(
            col(flag_column) | lead(flag_column).over(window), col("next_ts")
        ),
    }
    return (
        calendar.withColumns(adjacent_timestamps)
        .dropna("all", subset=list(adjacent_timestamps))
        .drop(flag_column)
    )


def describe_pairs(history: DataFrame) -> DataFrame:
    """Return each pair of consecutive snapshots in a branch, with the minutes between them and both row counts."""
    calendar = build_calendar(
        history.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("row_count"))
    )
    return calendar.select(
        *PAIR_KEY,
        elapsed(col("previous_ts"), col("snapshot_ts"), timedelta(minutes=1)).alias(
            "minutes_between"
        ),
        "row_count",
        lag("row_count").over(calendar_window()).alias("previous_row_count"),
        col("next_ts").isNull().alias("is_latest"),
    ).where("previous_ts IS NOT NULL")


def filter_to_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter the history to a materialized list of snapshots.

    A short list is also applied as a literal predicate, which enables partition pruning when the history is
    partitioned by ``snapshot_ts`` or ``snapshot_month``.
    """
    timestamp_rows = (
        snapshots.select(col("snapshot_ts").cast("string"))
        .distinct()
        .take(MAX_PUSHDOWN_TIMESTAMPS + 1)
    )
    timestamps = sorted(row.snapshot_ts for row in timestamp_rows)
    if not timestamps:
        return history.limit(0)
    if len(timestamps) <= MAX_PUSHDOWN_TIMESTAMPS:
        literals = ", ".join(f"TIMESTAMP_NTZ '{ts}'" for ts in timestamps)
        history = history.where(f"snapshot_ts IN ({literals})")
        if "snapshot_month" in history.columns:
            history = history.where(
                col("snapshot_month").isin(sorted({ts[:7] for ts in timestamps}))
            )
    return history.join(snapshots.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")


def get_latest_snapshot_rows(history: DataFrame) -> DataFrame:
    """Return the rows of each branch's latest snapshot."""
    latest_snapshots = history.groupBy("branch_cd").agg(
        F.max("snapshot_ts").alias("snapshot_ts")
    )
    return filter_to_snapshots(history, materialize(latest_snapshots, "snapshots"))
