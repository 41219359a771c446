"""Predict the likely cause of drift for each product.

There are no ground-truth causes, but they can be inferred from later snapshots: a sync error reverts, a late posting is
offset by the other side, and a stock count difference persists. Heuristic rules label drift by the change that follows.

Where the label does not depend on later data, as for a narrowing gap, the rule is applied directly. For the rest, the
model counts label frequencies per feature pattern before a cutoff and is evaluated on the held-out period after it.
Its metrics measure agreement with the heuristic labels, not with ground truth.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.accuracy import EXACT_MATCH_SCORE
from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.operators.comparison import compare
from tallyhouse.operators.series import add_sort_key, ordered_product_window
from tallyhouse.operators.snapshots import PAIR_KEY, SNAPSHOT_KEY
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.scratch import materialize

CAUSES = ("unposted_movement", "stock_count", "sync_error", "return_or_cancellation")
UNPOSTED, COUNT, SYNC, RETURN = CAUSES


def predict_drift_causes(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per snapshot and drifted product with its ``gap_move`` and likely ``cause``.

    ``basis`` is ``rule`` or ``forecast``. For a forecast, ``confidence`` is estimated from the samples labelled before
    ``cutoff``, and ``held_out_agreement`` is measured per pattern on the samples from ``cutoff`` on, which are flagged
    ``is_held_out``. Where ``hindsight_cause`` depends on the next snapshot, it is null until that snapshot exists.
    """
    timeline = Timeline.whole(history)
    change = col("step")
    feature_bitmask = sum(
        flag.eqNullSafe(True).cast("int") * 2**bit
        for bit, flag in enumerate(_build_features().values())
    )
    needs_forecast = _depends_on_next_change(change)
    samples = materialize(
        timeline.dated(
            _build_gap_changes(compare(timeline)).where("step.is_changed")
        ).select(
            *SNAPSHOT_KEY,
            "prod_cd",
            change["gap_move"].alias("gap_move"),
            when(needs_forecast, feature_bitmask).otherwise(-1).alias("pattern"),
            _classify_cause(sequel=when(lit(False), change)).alias("presumed_cause"),
            when(
                ~needs_forecast | isnotnull("next_ts"),
                _classify_cause(sequel=col("after")),
            ).alias("hindsight_cause"),
            (col("next_ts") < timestamp_ntz_lit(cutoff))
            .eqNullSafe(True)
            .alias("is_training"),
            (col("snapshot_ts") >= timestamp_ntz_lit(cutoff)).alias("is_held_out"),
        ),
        "cases",
    )
    forecasts = materialize(
        _majority_label_per_pattern(samples.where("pattern >= 0")), "forecasts"
    )
    return samples.join(forecasts, "pattern", "left").select(
        *SNAPSHOT_KEY,
        "prod_cd",
        "gap_move",
        coalesce("forecast", "presumed_cause").alias("cause"),
        when(col("pattern") >= 0, "forecast").otherwise("rule").alias("basis"),
        "confidence",
        "held_out_agreement",
        "is_held_out",
        "hindsight_cause",
    )


def _majority_label_per_pattern(samples: DataFrame) -> DataFrame:
    """Return the most frequent label for each feature pattern seen in training."""
    label_counts = (
        samples.where("hindsight_cause IS NOT NULL")
        .groupBy("pattern", "hindsight_cause")
        .agg(
            count_if("is_training").alias("earlier"),
            count_if("is_held_out").alias("later"),
        )
    )
    majority = F.max(struct("earlier", "hindsight_cause", "later"))
    forecasts = label_counts.groupBy("pattern").agg(
        when(majority["earlier"] > 0, majority["hindsight_cause"]).alias("forecast"),
        # Laplace smoothing prevents overconfidence on rare patterns.
        ((majority["earlier"] + 1) / (F.sum("earlier") + len(CAUSES))).alias(
            "confidence"
        ),
        try_divide(majority["later"], F.sum("later")).alias("held_out_agreement"),
    )
    return forecasts.where("forecast IS NOT NULL")


def _build_gap_changes(comparison: DataFrame) -> DataFrame:
    """Return each mismatched product's change (``step``) per snapshot pair, with the previous and next changes.

    If a product has duplicate rows in a pair, the largest change is used.
    """
    change = struct(
        "is_changed",
        "change_abs",
        (col("physical_diff") - col("cms_diff")).alias("gap_move"),
        (col("physical_today") - col("cms_qty_today")).alias("gap"),
        "cms_diff",
        "physical_diff",
        "listed_yesterday",
        "listed_today",
        (col("wms_qty_today") == 0).alias("has_no_warehouse"),
    )
    window = ordered_product_window()
    previous_change = when(
        lag("snapshot_ts").over(window) == col("previous_ts"), lag("step").over(window)
    )
    next_change = when(
        lead("previous_ts").over(window) == col("snapshot_ts"),
        lead("step").over(window),
    )
    return (
        comparison.where(
            least("accuracy_yesterday", "accuracy_today") < EXACT_MATCH_SCORE
        )
        .groupBy("prod_cd", *PAIR_KEY)
        .agg(F.max(change).alias("step"))
        .transform(add_sort_key)
        .withColumns({"before": previous_change, "after": next_change})
    )


def _classify_cause(sequel: Column) -> Column:
    """Classify the cause of a gap change, given the next change (``sequel``).

    A change that narrows the gap by reversing the previous one inherits its cause; any other narrowing is a stock count.
    """
    previous_change = col("before")
    change = col("step")
    return (
        when(_widens_gap(change), _classify_widening_cause(change, sequel))
        .when(
            _is_reversed_by(previous_change, change),
            _classify_widening_cause(previous_change, change),
        )
        .otherwise(COUNT)
    )


def _classify_widening_cause(change: Column, sequel: Column) -> Column:
    return (
        when(
            _is_reversed_by(change, sequel)
            & _is_jump(change)
            & _reverts_to_baseline(change, sequel),
            SYNC,
        )
        .when(_is_unbooked_physical_increase(change), RETURN)
        .when(
            _is_reversed_by(change, sequel) | (change["physical_diff"] == 0), UNPOSTED
        )
        .otherwise(COUNT)
    )


def _depends_on_next_change(change: Column) -> Column:
    return _widens_gap(change) & (
        _is_jump(change)
        | ~(_is_unbooked_physical_increase(change) | (change["physical_diff"] == 0))
    )


def _build_features() -> dict[str, Column]:
    """Build boolean features for a gap-widening change, using only data available at snapshot time."""
    change = col("step")
    return {
        "is_jump": _is_jump(change),
        "is_shortage": change["gap_move"] < 0,
        "adds_physical_alone": _is_unbooked_physical_increase(change),
        "book_moved_alone": change["physical_diff"] == 0,
        "book_rose": change["cms_diff"] > 0,
        "warehouse_vanished": change["has_no_warehouse"]
        & (change["physical_diff"] < 0),
        "follows_match": change["gap"] == change["gap_move"],
        "entered_list": ~change["listed_yesterday"],
    }


def _widens_gap(change: Column) -> Column:
    return F.abs(change["gap"]) > F.abs(change["gap"] - change["gap_move"])


def _is_reversed_by(change: Column, sequel: Column) -> Column:
    return sequel["gap_move"] == -change["gap_move"]


def _is_jump(change: Column) -> Column:
    return change["change_abs"] > EXACT_MATCH_SCORE / 2


def _reverts_to_baseline(change: Column, sequel: Column) -> Column:
    """Check whether book and physical stock return close to baseline; a late posting leaves both at the new level."""
    return (
        F.abs(change["cms_diff"] + sequel["cms_diff"]) < F.abs(change["gap_move"]) / 2
    )


def _is_unbooked_physical_increase(change: Column) -> Column:
    return (
        (change["physical_diff"] > 0)
        & (change["gap_move"] > 0)
        & change["listed_yesterday"]
    )
