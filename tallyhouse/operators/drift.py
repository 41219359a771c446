"""Filter, rank and summarize drift, the changed rows of a snapshot comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide, when

from tallyhouse.functions.accuracy import zero_if_null, to_tenths
from tallyhouse.operators.comparison import SIDE_VALUES, add_differences
from tallyhouse.plans.copies import (
    COPIES_COLUMN,
    collapse_duplicates,
    duplicate_count,
    expand_duplicates,
    expand_duplicates_without_shuffle,
)
from tallyhouse.plans.ranking import add_preceding_totals
from tallyhouse.plans.scratch import materialize

SUMMARY_MEASURES = [
    "total",
    "changed",
    "increased",
    "decreased",
    "changed_pct",
    "avg_change",
    "max_change",
    "min_change",
]
_DETAIL_COLUMNS = ["prod_cd", "prod_nm", *SIDE_VALUES]


def filter_changed_rows(comparison: DataFrame) -> DataFrame:
    """Return the changed rows of a comparison, with collapsed duplicates expanded."""
    return expand_duplicates(comparison.where("is_changed"))


def materialize_changes(comparison: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Materialize the changed rows of a comparison for reuse by downstream steps."""
    columns = [
        name
        for name in (*group_keys, *_DETAIL_COLUMNS, COPIES_COLUMN)
        if name in comparison.columns
    ]
    return add_differences(
        materialize(comparison.where("is_changed").select(*columns), "changes")
    )


def materialize_changes_with_summary(
    comparison: DataFrame, group_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute ``materialize_changes`` and ``summarize_drift`` in one pass, reducing unchanged rows to a count per pair."""
    details = when(col("is_changed"), struct(*_DETAIL_COLUMNS))
    deduplicated = collapse_duplicates(
        comparison.select(
            *group_keys,
            details.alias("details"),
            duplicate_count(comparison).alias(COPIES_COLUMN)
        )
    )
    materialized = add_differences(
        materialize(
            deduplicated.select(*group_keys, "details.*", COPIES_COLUMN), "changes"
        )
    )
    changes = materialized.where("is_changed")
    return (
        changes
        if COPIES_COLUMN in comparison.columns
        else expand_duplicates_without_shuffle(changes)
    ), summarize_drift(materialized, group_keys)


def change_direction() -> Column:
    """Label a changed row's accuracy delta as ``increase`` or ``decrease``."""
    return when(col("change") > 0, "increase").otherwise("decrease")


def rank_changes(changes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``rank_no``, ``direction`` and ``direction_rank`` to materialized changes.

    Rows are ranked by descending absolute change. Ties share a rank.
    """
    copies = duplicate_count(changes)
    is_increase = col("change") > 0
    with_totals = add_preceding_totals(
        changes,
        group_keys,
        order=[-col("change_abs"), "prod_cd"],
        weights={
            "rises": when(is_increase, copies).otherwise(0),
            "falls": when(is_increase, 0).otherwise(copies),
        },
        share_ties=True,
    )
    rank_columns = {
        "rank_no": expr("rises + falls + 1"),
        "direction": change_direction(),
        "direction_rank": expr("if(change > 0, rises, falls) + 1"),
    }
    return expand_duplicates(
        with_totals.withColumns(rank_columns).drop("rises", "falls")
    )


def summarize_drift(comparison: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate total rows, changed rows by direction, and change magnitudes (0 without drift) per snapshot pair.

    The output has ``SUMMARY_MEASURES`` plus ``change_tenths``, the exact sum that reports use to compute the mean.
    """
    copies = duplicate_count(comparison)
    is_changed = col("is_changed")
    change = col("change")
    magnitude = when(is_changed, col("change_abs"))
    totals = comparison.groupBy(*group_keys).agg(
        F.sum(copies).alias("total"),
        zero_if_null(F.sum(when(is_changed & (change > 0), copies))).alias("increased"),
        zero_if_null(F.sum(when(is_changed & (change < 0), copies))).alias("decreased"),
        zero_if_null(F.max(magnitude)).alias("max_change"),
        zero_if_null(F.min(magnitude)).alias("min_change"),
        F.sum(magnitude * copies).alias("change_total"),
        F.sum(to_tenths(magnitude) * copies).alias("change_tenths"),
    )
    return (
        totals.withColumn("changed", expr("increased + decreased"))
        .withColumn("changed_pct", expr("changed / total * 100"))
        .withColumn("avg_change", zero_if_null(try_divide("change_total", "changed")))
        .select(*group_keys, *SUMMARY_MEASURES, "change_tenths")
    )
