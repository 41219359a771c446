"""Streaming jobs over stock position extracts.

Late data is always accepted, so there are no watermarks. Per-product state cannot detect that a product is missing
from a snapshot, which matters as much as its presence, so these streams use the stored history as their state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.mismatches import compute_mismatch_streaks
from tallyhouse.analytics.trends import weekly_accuracy
from tallyhouse.functions.accuracy import export_accuracy, gap
from tallyhouse.functions.times import month_key
from tallyhouse.jobs.history_tables import store_drift
from tallyhouse.operators.series import aggregate_product_totals
from tallyhouse.operators.snapshots import (
    QUANTITIES,
    SNAPSHOT_KEY,
    calendar_window,
    build_calendar,
    filter_flagged_pairs,
    filter_to_snapshots,
)
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.unions import union_by_name
from tallyhouse.sinks import stored_tables
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.streaming.deliveries import start_foreach_batch


def get_history_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of scored rows written by ``start_history`` or ``start_drift``."""
    return stored_tables.delivered_snapshots(spark, f"{state_dir}/history")


def get_drift_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of changed products maintained by ``start_drift``."""
    return stored_tables.drift(spark, f"{state_dir}/drift")


def get_mismatch_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of per-snapshot mismatch lists maintained by ``start_open_mismatches``."""
    return stored_tables.mismatch_lists(spark, f"{state_dir}/mismatches")


def open_mismatches(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return the mismatched products from each branch's latest snapshot in the mismatch table."""
    mismatch_table = get_mismatch_table(spark, state_dir)
    latest = (
        mismatch_table.entries()
        .groupBy("branch_cd")
        .agg(F.max("snapshot_ts").alias("snapshot_ts"))
    )
    return _read_snapshots(mismatch_table, materialize(latest, "snapshots")).drop(
        "snapshot_ts", "snapshot_month"
    )


def get_weekly_accuracy_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of weekly metrics maintained by ``start_weekly_accuracy``."""
    return stored_tables.weekly_accuracy(spark, f"{state_dir}/weekly_accuracy")


def start_history(
    extracts: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Score incoming rows and append them to the history table exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(
            get_history_table(batch_df.sparkSession, state_dir), batch_df, batch_id
        )

    return start_foreach_batch(
        _score_extracts(extracts), process_batch, state_dir, interval
    )


def start_drift(
    extracts: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the drift table, recomputing only the pairs in which a micro-batch touched either snapshot."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = get_history_table(batch_df.sparkSession, state_dir)
        _write_batch(history, batch_df, batch_id)
        affected = materialize(
            filter_flagged_pairs(
                _build_snapshot_calendar(history, batch_id), "is_touched"
            ),
            "calendar",
        )
        timeline = Timeline.of(_read_snapshots(history, affected), affected)
        store_drift(timeline, get_drift_table(batch_df.sparkSession, state_dir))

    return start_foreach_batch(
        _score_extracts(extracts), process_batch, state_dir, interval
    )


def start_open_mismatches(
    extracts: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the mismatch table read by ``open_mismatches``.

    Each branch's lists are recomputed from the earliest snapshot a micro-batch touched, seeded with the preceding
    stored list. The cost therefore depends on how late the rows are, not on the length of the history.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        gap_table = stored_tables.delivered_gaps(
            batch_df.sparkSession, f"{state_dir}/gaps"
        )
        # Matching rows contribute no gap. Collapse them into one null-prod_cd row to record that the snapshot exists.
        masked_df = batch_df.withColumn(
            "prod_cd", when(col("gap_qty") != 0, col("prod_cd"))
        )
        _write_batch(
            gap_table,
            aggregate_product_totals(masked_df, gap_qty=F.sum("gap_qty")),
            batch_id,
        )
        calendar = _build_snapshot_calendar(gap_table, batch_id).withColumn(
            "is_due", bool_or("is_touched").over(calendar_window())
        )
        _recompute_mismatch_lists(
            get_mismatch_table(batch_df.sparkSession, state_dir),
            gap_table,
            materialize(calendar, "calendar"),
        )

    return start_foreach_batch(
        extracts.select(*SNAPSHOT_KEY, "prod_cd", gap().alias("gap_qty")),
        process_batch,
        state_dir,
        interval,
    )


def start_weekly_accuracy(
    extracts: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the weekly accuracy table. Spark keeps running totals in state and emits only the updated weeks."""
    table = get_weekly_accuracy_table(extracts.sparkSession, state_dir)
    return start_foreach_batch(
        weekly_accuracy(extracts),
        lambda batch_df, _: table.replace(batch_df),
        state_dir,
        interval,
    )


def _score_extracts(extracts: DataFrame) -> DataFrame:
    return extracts.select(
        *SNAPSHOT_KEY,
        "prod_cd",
        "prod_nm",
        *QUANTITIES,
        export_accuracy().alias("accuracy"),
    )


def _write_batch(table: KeyedTable, df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch, overwriting any earlier attempt, and record every snapshot it touched."""
    df = df.withColumns(
        {"snapshot_month": month_key(col("snapshot_ts")), "delivery_id": lit(batch_id)}
    )
    table.replace(
        df,
        entries=lambda stored_df: stored_df.select(
            "delivery_id", *SNAPSHOT_KEY
        ).distinct(),
    )


def _build_snapshot_calendar(table: KeyedTable, batch_id: int) -> DataFrame:
    """Build a calendar of all snapshots from the table's entries, not its rows, flagging those the batch touched."""
    is_touched = bool_or(col("delivery_id") == batch_id)
    return build_calendar(
        table.entries().groupBy(*SNAPSHOT_KEY).agg(is_touched.alias("is_touched"))
    )


def _read_snapshots(table: KeyedTable, snapshots: DataFrame) -> DataFrame:
    return filter_to_snapshots(
        table.read(wanted=snapshots.select(*SNAPSHOT_KEY)), snapshots
    )


def _recompute_mismatch_lists(
    mismatch_table: KeyedTable, gap_table: KeyedTable, calendar: DataFrame
) -> None:
    """Overwrite the mismatch list of every snapshot flagged ``is_due`` in the materialized calendar."""
    calendar = calendar.withColumn(
        "next_is_due", lead("is_due").over(calendar_window())
    )
    due = calendar.where("is_due")
    last_valid = calendar.where("next_is_due AND NOT is_due")
    due_gaps, previous_mismatches = run_concurrently(
        mismatch_table.spark,
        partial(_read_snapshots, gap_table, due),
        partial(_read_snapshots, mismatch_table, last_valid),
    )
    new_mismatches = aggregate_product_totals(
        due_gaps, gap_qty=F.sum("gap_qty"), snapshot_count=lit(1)
    ).where("gap_qty != 0")
    # Treat each carried-over mismatch as a single segment covering its streak so far.
    segments = (
        union_by_name(new_mismatches, previous_mismatches)
        .join(calendar, SNAPSHOT_KEY)
        .withColumn("snapshot_ts", coalesce("since_ts", "snapshot_ts"))
        .drop("since_ts")
    )
    streaks = (
        compute_mismatch_streaks(segments)
        .where("is_due")
        .withColumn("snapshot_month", month_key(col("snapshot_ts")))
    )
    mismatch_table.replace(streaks, entries=due)
