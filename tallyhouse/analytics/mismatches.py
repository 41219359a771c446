"""Analysis of gaps between physical and book stock: their duration and likely causes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    median,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.accuracy import gap
from tallyhouse.functions.times import elapsed
from tallyhouse.operators.series import (
    PRODUCT_KEY,
    add_run_start,
    partition_by_product,
    next_snapshot_value,
    previous_snapshot_value,
    build_product_series,
    aggregate_product_totals,
    full_product_window,
)
from tallyhouse.operators.snapshots import SNAPSHOT_KEY, get_latest_snapshot_rows
from tallyhouse.operators.timeline import Timeline


def find_mismatch_episodes(history: DataFrame) -> DataFrame:
    """Return each run of consecutive snapshots where a product had a gap, and its outcome: matched, removed or open."""
    outcome = (
        when(col("closed_ts").isNull(), "open")
        .when(col("stayed_listed"), "matched")
        .otherwise("removed")
    )
    return (
        build_product_series(Timeline.whole(history), gap_qty=F.sum(gap()))
        .withColumn("stays_listed", next_snapshot_value("snapshot_ts").isNotNull())
        .where("gap_qty != 0")
        .transform(add_run_start)
        .groupBy(*PRODUCT_KEY, col("run_start").alias("start_ts"))
        .agg(
            F.max("snapshot_ts").alias("last_ts"),
            count("*").alias("snapshot_count"),
            F.max(F.abs("gap_qty")).alias("peak_gap"),
            max_by("next_ts", "snapshot_ts").alias("closed_ts"),
            bool_and("stays_listed").alias("stayed_listed"),
        )
        .withColumn("outcome", outcome)
        .drop("stayed_listed")
    )


def compute_mismatch_streaks(intervals: DataFrame) -> DataFrame:
    """Compute the start time and snapshot count of a product's mismatch streak as of the end of each interval.

    Each input interval spans ``snapshot_count`` snapshots, from ``snapshot_ts`` up to ``next_ts``.
    """
    streak_window = Window.partitionBy(*PRODUCT_KEY, "since_ts").orderBy("snapshot_ts")
    return (
        add_run_start(partition_by_product(intervals))
        .withColumnRenamed("run_start", "since_ts")
        .withColumn("snapshot_count", F.sum("snapshot_count").over(streak_window))
    )


def find_stale_pending_stock(history: DataFrame, min_days: int = 7) -> DataFrame:
    """Return pending stock whose quantity has been unchanged for at least ``min_days`` as of the latest snapshot."""
    pending = build_product_series(
        Timeline.whole(history).where(col("waiting_qty") != 0),
        waiting_qty=F.sum("waiting_qty"),
    )
    return (
        add_run_start(pending.where("waiting_qty != 0"), col("waiting_qty"))
        .groupBy(*PRODUCT_KEY, "waiting_qty", col("run_start").alias("since_ts"))
        .agg(
            count("*").alias("snapshot_count"),
            elapsed(F.min("snapshot_ts"), F.max("snapshot_ts"), timedelta(days=1))
            .cast("int")
            .alias("stuck_days"),
            bool_or(col("next_ts").isNull()).alias("is_open"),
        )
        .where(col("is_open") & (col("stuck_days") >= min_days))
        .drop("is_open")
    )


def find_cross_branch_offsets(history: DataFrame) -> DataFrame:
    """Return products currently short at some branches and in surplus at others, e.g. after an unrecorded transfer."""
    abs_gap = F.abs("gap_qty")
    gap_kinds = {"short": col("gap_qty") < 0, "over": col("gap_qty") > 0}
    sort_key = struct(-abs_gap, "branch_cd")
    return (
        aggregate_product_totals(
            get_latest_snapshot_rows(history).where(gap() != 0), gap_qty=F.sum(gap())
        )
        .groupBy("prod_cd")
        .agg(
            *[
                count_if(condition).alias(f"{kind}_branches")
                for kind, condition in gap_kinds.items()
            ],
            *[
                F.sum(when(condition, abs_gap)).alias(f"{kind}_qty")
                for kind, condition in gap_kinds.items()
            ],
            least(
                *[F.sum(when(condition, abs_gap)) for condition in gap_kinds.values()]
            ).alias("offset_qty"),
            *[
                F.min(when(condition, sort_key))["branch_cd"].alias(
                    f"most_{kind}_branch"
                )
                for kind, condition in gap_kinds.items()
            ],
        )
        .where("short_branches > 0 AND over_branches > 0")
    )


def find_swapped_products(history: DataFrame) -> DataFrame:
    """Return same-brand product pairs that went from matching to equal and opposite gaps, e.g. after a mispick.

    Candidates are counted instead of paired: a group with more than one shortage or surplus is ambiguous.
    """
    gap_qty = col("gap_qty")
    new_gaps = (
        build_product_series(
            Timeline.whole(history), gap_qty=F.sum(gap()), brand_nm=F.min("brand_nm")
        )
        .withColumn("gap_before", previous_snapshot_value(gap_qty))
        .where("gap_before = 0 AND gap_qty != 0 AND brand_nm IS NOT NULL")
    )
    return (
        new_gaps.groupBy(*SNAPSHOT_KEY, "brand_nm", F.abs(gap_qty).alias("swap_qty"))
        .agg(
            min_by("prod_cd", gap_qty).alias("short_prod_cd"),
            max_by("prod_cd", gap_qty).alias("over_prod_cd"),
            ((count_if(gap_qty < 0) == 1) & (count_if(gap_qty > 0) == 1)).alias(
                "is_clear"
            ),
        )
        .where("is_clear")
        .drop("is_clear")
    )


def find_gap_outliers(
    history: DataFrame, min_snapshots: int = 8, min_score: float = 10.0
) -> DataFrame:
    """Return gaps over ``min_score`` median absolute deviations (MAD, floored at 1) from the product's median gap."""
    product_window = full_product_window()
    gap_qty = col("gap_qty")
    deviation = gap_qty - col("median_gap")
    # A product whose gap range is at most min_score cannot have outliers, so skip computing its medians.
    gap_range = F.max(gap_qty).over(product_window) - F.min(gap_qty).over(
        product_window
    )
    return (
        build_product_series(Timeline.whole(history), gap_qty=F.sum(gap()))
        .withColumn(
            "is_candidate",
            (count("*").over(product_window) >= min_snapshots)
            & (gap_range > min_score),
        )
        .where("is_candidate")
        .withColumn("median_gap", median(gap_qty).over(product_window))
        .withColumn("median_deviation", median(F.abs(deviation)).over(product_window))
        .withColumn("outlier_score", deviation / greatest("median_deviation", lit(1.0)))
        .where(F.abs("outlier_score") > min_score)
        .select(
            *PRODUCT_KEY,
            "snapshot_ts",
            gap_qty,
            "median_gap",
            "median_deviation",
            "outlier_score",
        )
    )
