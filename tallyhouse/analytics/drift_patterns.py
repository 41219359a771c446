"""Drift patterns across all consecutive snapshot pairs, based on the output of ``operators.comparison.compare``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lead,
    least,
    row_number,
    when,
)

from tallyhouse.functions.accuracy import EXACT_MATCH_SCORE
from tallyhouse.functions.times import month_key
from tallyhouse.operators.series import (
    PRODUCT_KEY,
    add_sort_key,
    ordered_product_window,
)
from tallyhouse.operators.snapshots import PAIR_KEY, SNAPSHOT_KEY
from tallyhouse.plans.copies import duplicate_count, expand_duplicates


def chronic_drifters(comparison: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each branch's most frequently drifting products. Spark applies ``top_n`` before shuffling by branch."""
    rank_window = Window.partitionBy("branch_cd").orderBy(
        desc("drift_count"), desc("decrease_count"), "prod_cd"
    )
    return (
        comparison.where("is_changed")
        .groupBy("prod_cd", *PAIR_KEY)
        .agg(
            bool_or(col("change") < 0).alias("fell"),
            F.max("change_abs").alias("change_abs"),
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("*").alias("drift_count"),
            count_if("fell").alias("decrease_count"),
            F.max("change_abs").alias("max_change"),
            F.max("snapshot_ts").alias("last_drift_ts"),
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .select(
            "branch_cd",
            "rank_no",
            "prod_cd",
            "drift_count",
            "decrease_count",
            "max_change",
            "last_drift_ts",
        )
    )


def unreported_gap_moves(comparison: DataFrame) -> DataFrame:
    """Return rows whose gap changed but whose score did not, as happens at 0 and 99.9. The drift report omits them."""
    return (
        expand_duplicates(comparison.where("change = 0 AND cms_diff != physical_diff"))
        .selectExpr(
            *SNAPSHOT_KEY,
            "prod_cd",
            "accuracy_today AS accuracy",
            "physical_yesterday - cms_qty_yesterday AS gap_yesterday",
            "physical_today - cms_qty_today AS gap_today",
        )
        .withColumn("widened", F.abs("gap_today") > F.abs("gap_yesterday"))
    )


def drift_by_moving_side(comparison: DataFrame) -> DataFrame:
    """Aggregate drift by branch, month and source of change: product list, book, warehouse or pending stock."""
    row_weight = duplicate_count(comparison)
    change = col("change")
    change_source = (
        when(~col("listed_yesterday"), "new")
        .when(~col("listed_today"), "removed")
        .when(col("physical_diff") == 0, "book")
        .when(col("cms_diff") != 0, "both")
        .when(col("wms_qty_today") == col("wms_qty_yesterday"), "waiting")
        .otherwise("warehouse")
    )
    return (
        comparison.where("is_changed")
        .groupBy(
            "branch_cd",
            month_key(col("snapshot_ts")).alias("snapshot_month"),
            change_source.alias("moved_side"),
        )
        .agg(
            F.sum(when(change > 0, row_weight).otherwise(0)).alias("increased"),
            F.sum(when(change < 0, row_weight).otherwise(0)).alias("decreased"),
            (F.sum(col("change_abs") * row_weight) / F.sum(row_weight)).alias(
                "avg_change"
            ),
            F.sum((col("physical_diff") - col("cms_diff")) * row_weight).alias(
                "net_gap_move"
            ),
        )
    )


def track_accuracy_drops(comparison: DataFrame) -> DataFrame:
    """Classify the outcome of each reported accuracy drop as of the next snapshot.

    A product whose accuracy dropped is listed and mismatched, so the next snapshot pair has a row for it even if it
    has since been removed. Rows that match exactly in both snapshots can therefore be filtered out early.
    """
    product_window = ordered_product_window()
    before = col("accuracy_before")
    reported = col("accuracy_reported")
    after = col("accuracy_next")
    outcome = (
        when(col("next_ts").isNull(), "pending")
        .when(~col("listed_next"), "removed")
        .when(after >= before, "recovered")
        .when(after > reported, "improved")
        .when(after < reported, "worse")
        .otherwise("unchanged")
    )
    return (
        comparison.where(
            least("accuracy_yesterday", "accuracy_today") < EXACT_MATCH_SCORE
        )
        .groupBy("prod_cd", *PAIR_KEY)
        .agg(
            bool_or(col("is_changed") & (col("change") < 0)).alias("fell"),
            bool_or("listed_today").alias("listed"),
            F.min("accuracy_yesterday").alias("accuracy_before"),
            F.min("accuracy_today").alias("accuracy_reported"),
        )
        .transform(add_sort_key)
        .withColumns(
            {
                "next_ts": lead("snapshot_ts").over(product_window),
                "accuracy_next": lead(reported).over(product_window),
                "listed_next": lead("listed").over(product_window),
            }
        )
        .where("fell")
        .select(
            *SNAPSHOT_KEY,
            "prod_cd",
            "next_ts",
            before,
            reported,
            after,
            outcome.alias("outcome"),
        )
    )
