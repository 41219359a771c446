"""Ranks and running totals over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.tasks import ROWS_PER_TASK, compute_num_partitions


def all_groups_fit_in_task(
    df: DataFrame, by: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> bool:
    """Return whether every group is small enough for a single task."""
    return df.groupBy(*by).count().where(col("count") > rows_per_task).isEmpty()


def add_preceding_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weights: Mapping[str, Column],
    share_ties: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    largest_group: int | None = None,
) -> DataFrame:
    """Add a running total of each weight per group, excluding the current row. A weight of 1 gives rank - 1.

    ``df`` is scanned more than once, so materialize it first. ``order`` is ascending; negate a numeric column to sort
    descending. Ties are ordered arbitrarily, unless ``share_ties`` is set, which gives all tied rows the totals of the
    first. The ``by`` columns must not be null.

    If any group exceeds ``rows_per_task``, the rows are range-partitioned by the sort order. Running totals are
    computed per partition and then offset by the totals of the preceding partitions. The job that checks the group
    sizes also determines the partition count. Pass an upper bound of at most ``rows_per_task`` as ``largest_group`` to
    skip that job and let Spark choose the partition count.
    """
    weighted = df.withColumns(dict(weights))
    weight_cols = list(weights)
    if largest_group is not None and largest_group <= rows_per_task:
        return _add_window_totals(weighted, by, order, weight_cols, share_ties)
    row_count, largest_group = _get_total_and_max_group_size(df, by)
    num_partitions = compute_num_partitions(df.sparkSession, row_count, rows_per_task)
    if largest_group <= rows_per_task:
        partitioned = (
            weighted.repartition(num_partitions, *by)
            if row_count > rows_per_task
            else weighted
        )
        return _add_window_totals(partitioned, by, order, weight_cols, share_ties)

    # Range boundaries are sampled, so materialize the partition IDs to keep them consistent in both downstream plans.
    range_partitioned = weighted.repartitionByRange(num_partitions, *by, *order)
    sliced = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    partition_cols = [*by, "_slice"]
    return (
        _add_window_totals(
            sliced.repartition(num_partitions, *partition_cols),
            partition_cols,
            order,
            weight_cols,
            share_ties,
        )
        .join(
            materialize(_compute_slice_offsets(sliced, by, weight_cols), "offsets"),
            partition_cols,
        )
        .withColumns({name: col(name) + col("_offsets")[name] for name in weight_cols})
        .select(*weighted.columns)
    )


def _get_total_and_max_group_size(df: DataFrame, by: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the row count of the largest group."""
    observation = Observation()
    metric_exprs = F.sum("count").alias("total"), F.max("count").alias("largest")
    df.groupBy(*by).count().observe(observation, *metric_exprs).write.format(
        "noop"
    ).save(mode="append")
    metrics = observation.get
    return metrics["total"] or 0, metrics["largest"] or 0


def _add_window_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
    share_ties: bool,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    with_totals = df.withColumns(
        {name: _sum_preceding(name, window) for name in weights}
    )
    if not share_ties:
        return with_totals
    tie_window = Window.partitionBy(*partition_cols, *order)
    return with_totals.withColumns(
        {name: F.min(name).over(tie_window) for name in weights}
    )


def _compute_slice_offsets(
    sliced: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("_slice")
    offsets = struct(*[_sum_preceding(name, window).alias(name) for name in weights])
    totals = sliced.groupBy(*by, "_slice").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    return totals.select(*by, "_slice", offsets.alias("_offsets"))


def _sum_preceding(name: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
