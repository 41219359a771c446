"""Accuracy trends over time and across the organisation. All queries pre-aggregate before shuffling."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    unix_date,
    when,
)

from tallyhouse.functions.accuracy import (
    EXACT_MATCH_SCORE,
    export_accuracy,
    gap,
    mean_score,
    zero_if_null,
    to_tenths,
)
from tallyhouse.functions.times import elapsed, timestamp_ntz_lit, month_key, week_start
from tallyhouse.operators.series import (
    next_snapshot_value,
    previous_snapshot_value,
    build_product_series,
)
from tallyhouse.operators.snapshots import SNAPSHOT_KEY, score_rows
from tallyhouse.operators.timeline import Timeline

NEAR_MATCH_THRESHOLD = 95.0
# 2^14 HyperLogLog registers keep a distinct count within about 0.8% (one standard error) in at most 16 KiB per sketch.
SKETCH_BITS = 14


def compute_accuracy_trend(
    history_df: DataFrame, period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute accuracy, shortage and surplus per snapshot, plus the row-weighted mean score over the trailing period."""
    surplus = col("physical_qty") - col("cms_qty")
    time_unit = timedelta(microseconds=1)
    epoch_micros = elapsed(
        timestamp_ntz_lit(datetime(1970, 1, 1)), col("snapshot_ts"), time_unit
    )
    window = (
        Window.partitionBy("branch_cd")
        .orderBy(epoch_micros)
        .rangeBetween(1 - period // time_unit, Window.currentRow)
    )
    return (
        score_rows(history_df)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(col("accuracy") == EXACT_MATCH_SCORE).alias("exact_count"),
            _score_total().alias("tenths"),
            F.sum(greatest(-surplus, lit(0))).alias("shortage_qty"),
            F.sum(greatest(surplus, lit(0))).alias("surplus_qty"),
        )
        .select(
            *SNAPSHOT_KEY,
            "row_count",
            "exact_count",
            mean_score(col("tenths"), col("row_count")).alias("mean_accuracy"),
            "shortage_qty",
            "surplus_qty",
            mean_score(
                F.sum("tenths").over(window), F.sum("row_count").over(window)
            ).alias("week_accuracy"),
        )
    )


def compute_accuracy_rollup(history_df: DataFrame) -> DataFrame:
    """Roll up accuracy by month, company, branch and brand. ``depth`` is the number of active grouping columns."""
    rollup_cols = ["month", "comp_cd", "branch_cd", "brand_nm"]
    # A rollup duplicates every input row once per level, so pre-aggregate to one row per product and month.
    per_product_df = (
        score_rows(history_df)
        .withColumn("month", _month())
        .groupBy(*rollup_cols, "prod_cd")
        .agg(
            count("*").alias("rows"),
            _score_total().alias("tenths"),
            F.sum(F.abs(col("physical_qty") - col("cms_qty"))).alias("gap"),
        )
    )
    return (
        per_product_df.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("rows").alias("row_count"),
            count_distinct("prod_cd").alias("product_count"),
            mean_score(F.sum("tenths"), F.sum("rows")).alias("mean_accuracy"),
            F.sum("gap").alias("abs_gap_qty"),
        )
        .withColumn("snapshot_month", month_key(col("month")))
        .select(
            "depth",
            "snapshot_month",
            *rollup_cols[1:],
            "row_count",
            "product_count",
            "mean_accuracy",
            "abs_gap_qty",
        )
    )


def weekly_accuracy(history_df: DataFrame) -> DataFrame:
    """Compute accuracy per branch, calendar week and brand. Supports batch and streaming DataFrames."""
    return (
        score_rows(history_df)
        .groupBy(
            "branch_cd", week_start(col("snapshot_ts")).alias("week_start"), "brand_nm"
        )
        .agg(
            count("*").alias("row_count"),
            count_if(col("accuracy") < EXACT_MATCH_SCORE).alias("mismatch_count"),
            mean_score(_score_total(), count("*")).alias("mean_accuracy"),
            F.min("accuracy").alias("min_accuracy"),
        )
    )


def count_band_transitions(history_df: DataFrame) -> DataFrame:
    """Count product transitions between accuracy bands across consecutive snapshots, including self-transitions."""

    def build_transition(from_score: Column, to_score: Column) -> Column:
        return struct(
            _accuracy_band(from_score).alias("from_band"),
            _accuracy_band(to_score).alias("to_band"),
        )

    score = col("score")
    previous_score = col("before")
    next_score = col("after")
    # An absent product has no row, so its last row also emits the transition to the "absent" band.
    incoming_transition = when(
        col("previous_ts").isNotNull(), build_transition(previous_score, score)
    )
    exit_transition = when(
        col("next_ts").isNotNull() & next_score.isNull(),
        build_transition(score, next_score),
    )
    return (
        build_product_series(Timeline.whole(history_df), score=F.min(export_accuracy()))
        .withColumns(
            {
                "before": previous_snapshot_value(score),
                "after": next_snapshot_value(score),
            }
        )
        .select("branch_cd", inline(array(incoming_transition, exit_transition)))
        .where("from_band IS NOT NULL")
        .groupBy("branch_cd", "from_band", "to_band")
        .agg(count("*").alias("move_count"))
        .withColumn(
            "move_share",
            F.expr(
                "move_count / sum(move_count) OVER (PARTITION BY branch_cd, from_band)"
            ),
        )
    )


def estimate_gap_quantiles(
    history_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 of the non-zero absolute gaps per branch, by month and overall (``all``)."""
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        history_df.select(
            "branch_cd", _month().alias("month"), F.abs(gap()).alias("size")
        )
        .where("size > 0")
        .groupingSets([["branch_cd", "month"], ["branch_cd"]], "branch_cd", "month")
        .agg(
            count("*").alias("row_count"),
            F.max("size").alias("max_gap"),
            quantiles.alias("estimates"),
        )
        .select(
            "branch_cd",
            coalesce(month_key(col("month")), lit("all")).alias("snapshot_month"),
            "row_count",
            "max_gap",
            *[
                col("estimates")[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )


def estimate_rolling_product_counts(history_df: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct counts of stocked and mismatched products over the ``days`` ending on each snapshot day.

    Daily HyperLogLog sketches are built once and merged per window, so overlapping windows do not rescan rows.
    """
    code_exprs = {"stocked_products": col("prod_cd")}
    code_exprs["mismatched_products"] = when(
        export_accuracy() < EXACT_MATCH_SCORE, col("prod_cd")
    )
    sketches = [
        hll_sketch_agg(expr, SKETCH_BITS).alias(name)
        for name, expr in code_exprs.items()
    ]
    window = (
        Window.partitionBy("branch_cd")
        .orderBy(unix_date("calendar_day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        history_df.groupBy(
            "branch_cd", col("snapshot_ts").cast("date").alias("calendar_day")
        )
        .agg(count("*").alias("rows"), *sketches)
        .select(
            "branch_cd",
            "calendar_day",
            F.sum("rows").over(window).alias("row_count"),
            *[hll_union_agg(name).over(window).alias(name) for name in code_exprs],
        )
        # Union each sketch with itself: an unmerged sketch's estimate depends on insertion order, a merged one's does not.
        .withColumns(
            {
                name: zero_if_null(hll_sketch_estimate(hll_union(name, name)))
                for name in code_exprs
            }
        )
    )


def _score_total() -> Column:
    return F.sum(to_tenths(col("accuracy")))


def _month() -> Column:
    return trunc(col("snapshot_ts").cast("date"), "month")


def _accuracy_band(score: Column) -> Column:
    return (
        when(score.isNull(), "absent")
        .when(score == EXACT_MATCH_SCORE, "exact")
        .when(score >= NEAR_MATCH_THRESHOLD, "near")
        .when(score > 0, "off")
        .otherwise("zero")
    )
