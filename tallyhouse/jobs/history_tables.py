"""Tables derived from the snapshot history: drift, current stock and validity periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from tallyhouse.functions.times import month_key
from tallyhouse.operators.comparison import compare
from tallyhouse.operators.drift import filter_changed_rows
from tallyhouse.operators.series import PRODUCT_KEY, partition_by_product
from tallyhouse.operators.snapshots import QUANTITIES, SNAPSHOT_KEY, filter_to_snapshots
from tallyhouse.operators.stock_states import (
    derive_merge_actions,
    aggregate_product_states,
    build_state_series,
    build_validity_periods,
)
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.scratch import materialize, materialize_with_metrics
from tallyhouse.plans.unions import union_by_name
from tallyhouse.sinks import stored_tables
from tallyhouse.sinks.keyed_table import KeyedTable


def store_drift(timeline: Timeline, table: KeyedTable) -> None:
    """Overwrite the stored drift for the timeline's snapshot pairs, clearing pairs that no longer have any."""
    changes = filter_changed_rows(compare(timeline)).withColumn(
        "snapshot_month", month_key(col("snapshot_ts"))
    )
    table.replace(changes, entries=timeline.pairs)


def replay_drift(history: DataFrame, table_dir: str) -> DataFrame:
    """Write the changed products for each pair of consecutive snapshots, and return the table."""
    table = stored_tables.drift(history.sparkSession, table_dir)
    store_drift(Timeline.whole(history), table)
    return table.read()


def merge_current_stock(snapshots: DataFrame, table_dir: str) -> DataFrame:
    """Merge each branch's latest snapshot into the current-stock table, and return the merge action per product.

    Snapshots older than the stored one are ignored, and branches without a snapshot are left unchanged.
    """
    table = stored_tables.current_stock(snapshots.sparkSession, table_dir)
    to_merge = materialize(
        snapshots.groupBy("branch_cd")
        .agg(F.max("snapshot_ts").alias("snapshot_ts"))
        .join(
            table.entries().withColumnRenamed("snapshot_ts", "stored_ts"),
            "branch_cd",
            "left",
        )
        .where("stored_ts IS NULL OR snapshot_ts >= stored_ts"),
        "snapshots",
    )
    existing = table.read().join(to_merge, "branch_cd", "left_semi")
    actions = materialize(
        derive_merge_actions(
            existing, aggregate_product_states(filter_to_snapshots(snapshots, to_merge))
        ),
        "actions",
    )
    table.replace(actions.where("action != 'delete'"), entries=to_merge)
    return actions


def extend_stock_versions(snapshots: DataFrame, table_dir: str) -> DataFrame:
    """Apply snapshots to the table of validity periods (SCD Type 2), and return the table.

    For each branch it covers, ``snapshots`` must contain every snapshot from some start time onward: the new ones, or
    everything from a late-arriving one on. Groups of periods that closed before then are neither read nor rewritten.
    """
    table = stored_tables.stock_versions(snapshots.sparkSession, table_dir)
    timeline = Timeline.whole(snapshots)
    calendar = timeline.calendar
    series = build_state_series(timeline)
    if table.exists():
        start_times = calendar.where("previous_ts IS NULL").select(
            "branch_cd", col("snapshot_ts").alias("start_ts")
        )
        _require_contiguous_snapshots(table, calendar, start_times)
        effective_periods, metrics = materialize_with_metrics(
            _get_effective_periods(table, start_times), "periods", size=count("*")
        )
        series = partition_by_product(
            union_by_name(series, effective_periods),
            timeline.row_count + metrics["size"],
        )
    end_times = calendar.select(
        "branch_cd", explode(array("snapshot_ts", "next_ts")).alias("valid_to")
    ).distinct()
    table.replace(build_validity_periods(series), entries=end_times)
    return table.read()


def _get_effective_periods(table: KeyedTable, start_times: DataFrame) -> DataFrame:
    """Return the stored periods in effect just before each branch's ``start_ts``, each as a synthetic snapshot row."""
    not_expired = "valid_to IS NULL OR valid_to >= start_ts"
    return (
        table.read(
            wanted=table.entries()
            .join(start_times, "branch_cd")
            .where(not_expired)
            .select(*table.key)
        )
        .join(start_times, "branch_cd")
        .where(not_expired)
        .where("valid_from < start_ts")
        .select(
            *PRODUCT_KEY,
            col("valid_from").alias("snapshot_ts"),
            col("start_ts").alias("next_ts"),
            *QUANTITIES,
        )
    )


def _require_contiguous_snapshots(
    table: KeyedTable, calendar: DataFrame, start_times: DataFrame
) -> None:
    existing = table.entries().withColumnRenamed("valid_to", "snapshot_ts")
    missing = (
        existing.join(start_times, "branch_cd")
        .where("snapshot_ts > start_ts")
        .join(calendar, SNAPSHOT_KEY, "left_anti")
    )
    if example := missing.first():
        raise ValueError(
            f"The stored snapshot of branch {example.branch_cd} at {example.snapshot_ts} is needed too."
        )
