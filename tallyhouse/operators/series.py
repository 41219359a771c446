"""Per-product time series over a branch's snapshots.

Rows are aggregated per snapshot before any window runs, so a window partition never has more rows than the branch has
snapshots, regardless of duplicate product codes. A longer history increases the number of tasks, not their size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, lit, when, xxhash64

from tallyhouse.operators.snapshots import SNAPSHOT_KEY
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.tasks import ROWS_PER_TASK, compute_num_partitions
from tallyhouse.plans.unions import union_by_name

PRODUCT_KEY = ["branch_cd", "prod_cd"]


def aggregate_product_totals(history: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate the given measures to one row per snapshot and product."""
    return history.groupBy(*SNAPSHOT_KEY, "prod_cd").agg(
        *[value.alias(name) for name, value in measures.items()]
    )


def build_product_series(timeline: Timeline, **measures: Column) -> DataFrame:
    """Return ``aggregate_product_totals`` with the calendar columns, partitioned for ``ordered_product_window``.

    Pre-aggregation costs a second shuffle and gains nothing when duplicate codes are rare, so it is applied only to
    skewed keys: ``timeline.most_repeated`` if available, otherwise ``timeline.crowded``. All other rows are
    aggregated after the shuffle, where duplicates cost time but no memory.
    """
    rows, skewed_keys, row_count = timeline.rows, timeline.crowded, timeline.row_count
    if skewed_keys is None:
        totals = aggregate_product_totals(
            _repartition_products(rows, row_count), **measures
        )
    else:
        if timeline.most_repeated is not None:
            skewed_keys = broadcast(timeline.most_repeated)
        join_condition = [
            rows[name].eqNullSafe(skewed_keys[name]) for name in skewed_keys.columns
        ]
        totals = union_by_name(
            aggregate_product_totals(
                _repartition_products(
                    rows.join(skewed_keys, join_condition, "left_anti"), row_count
                ),
                **measures
            ),
            aggregate_product_totals(
                rows.join(skewed_keys, join_condition, "left_semi"), **measures
            ),
        )
    # Spark skips this shuffle if the partitioning is preserved, as it is when the calendar is broadcast.
    return partition_by_product(timeline.dated(totals), row_count)


def partition_by_product(totals: DataFrame, row_count: int | None = None) -> DataFrame:
    """Prepare a table with at most one row per snapshot and product for ``ordered_product_window``.

    If ``row_count`` gives an upper bound on its size, each task gets at most about ``ROWS_PER_TASK`` rows.
    """
    return add_sort_key(_repartition_products(totals, row_count))


def add_sort_key(series: DataFrame) -> DataFrame:
    """Add ``product_hash`` to speed up sorts: unlike codes, hashes differ within Spark's eight-byte sort prefix."""
    return series.withColumn("product_hash", xxhash64(*PRODUCT_KEY))


def full_product_window() -> WindowSpec:
    """Return a window over all rows of a product at a branch. Requires the column from ``add_sort_key``."""
    return Window.partitionBy("product_hash", *PRODUCT_KEY)


def ordered_product_window() -> WindowSpec:
    """Return a window over a product's rows at a branch, ordered by snapshot time."""
    return full_product_window().orderBy("snapshot_ts")


def cumulative_product_window() -> WindowSpec:
    """Return a window over a product's rows at a branch, up to and including the current row."""
    return ordered_product_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def previous_snapshot_value(column: Column | str) -> Column:
    """Return the product's value in the previous snapshot, or null if absent. Plain ``lag`` would skip the gap."""
    window = ordered_product_window()
    return when(
        lag("next_ts").over(window) == col("snapshot_ts"), lag(column).over(window)
    )


def next_snapshot_value(column: Column | str) -> Column:
    """Return the product's value in the next snapshot, or null if it is absent or there is no next snapshot."""
    window = ordered_product_window()
    return when(
        lead("snapshot_ts").over(window) == col("next_ts"), lead(column).over(window)
    )


def add_run_start(series: DataFrame, state: Column | None = None) -> DataFrame:
    """Add ``run_start``: the start of the product's run of consecutive snapshots with the same non-null ``state``."""
    state = lit(True) if state is None else state
    start_ts = when(
        ~previous_snapshot_value(state).eqNullSafe(state), col("snapshot_ts")
    )
    return series.withColumn("run_start", start_ts).withColumn(
        "run_start", F.max("run_start").over(cumulative_product_window())
    )


def _repartition_products(rows: DataFrame, row_count: int | None) -> DataFrame:
    """Repartition by product, scaling the number of partitions per core to ``row_count`` if it is known."""
    if row_count is None:
        return rows.repartition(*PRODUCT_KEY)
    return rows.repartition(
        compute_num_partitions(rows.sparkSession, row_count, ROWS_PER_TASK),
        *PRODUCT_KEY
    )
