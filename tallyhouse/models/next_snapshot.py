"""Predict whether a matching product will drift, or a mismatch will clear, by the next snapshot.

Both models train on samples whose outcome was known before ``cutoff`` and score samples from ``cutoff`` on. Features
are point-in-time correct, so no future data leaks into a prediction.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log,
    log1p,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.accuracy import gap, zero_if_null
from tallyhouse.functions.times import elapsed, timestamp_ntz_lit
from tallyhouse.models.logistic import fit_logistic_regression
from tallyhouse.operators.series import (
    add_run_start,
    next_snapshot_value,
    previous_snapshot_value,
    build_product_series,
    cumulative_product_window,
    full_product_window,
)
from tallyhouse.operators.snapshots import SNAPSHOT_KEY, calendar_window
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize

# Smooth rates with a prior of one event in this many pseudo-observations to stabilise short histories.
PRIOR_CASES = 30
PEER_GROUPS = ("branch_cd", "brand_key", "prod_cd")


def drift_risk(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the ``risk`` that a matching product has a gap in the next snapshot; ``drifted`` is the actual outcome."""
    gap_qty = col("gap_qty")
    gap_before = col("gap_before")
    has_moved = col("book_move") != 0
    product_features = {
        "own_rate": _smoothed_log_rate(
            _cumulative_count((gap_before == 0) & (gap_qty != 0)),
            _cumulative_count(gap_before == 0),
        ),
        "mismatch_share": _cumulative_count(gap_qty != 0)
        / (_cumulative_count(lit(True)) + 1),
        "activity": (_cumulative_count(has_moved) + 1)
        / (_cumulative_count(gap_before.isNotNull()) + 2),
        "has_moved": has_moved,
        "has_just_cleared": zero_if_null(gap_before) != 0,
        "has_waiting": col("waiting_qty") != 0,
        "stock_size": log1p(F.abs("book_qty")),
    }
    drifted = _outcome_label(zero_if_null("gap_after") != 0)
    samples = materialize(
        _build_observations(history)
        .withColumns({**product_features, "drifted": drifted})
        .where(gap_qty == 0)
        .withColumn("own_record", _training_totals(cutoff, full_product_window()))
        .select(
            *SNAPSHOT_KEY,
            "prod_cd",
            "brand_key",
            "next_ts",
            "cadence",
            *product_features,
            "own_record",
            "drifted",
        ),
        "cases",
    )
    samples = _add_peer_rates(samples, cutoff)
    features = [
        *product_features,
        "cadence",
        *[f"{group}_rate" for group in PEER_GROUPS],
    ]
    risk = fit_logistic_regression(
        samples.where(_is_training_row(cutoff)), "drifted", features
    )
    return samples.where(_is_prediction_row(cutoff)).select(
        *SNAPSHOT_KEY, "prod_cd", "drifted", risk.alias("risk")
    )


def mismatch_recovery(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the ``clear_chance`` that a mismatch resolves by the next snapshot; ``cleared`` is the actual outcome."""
    gap_qty = col("gap_qty")
    gap_change = col("gap_qty") - zero_if_null("gap_before")
    has_gap_changed = col("gap_before").isNotNull() & (gap_change != 0)
    log_gap = log1p(F.abs(gap_qty))
    features = {
        "age": log1p(
            elapsed(col("run_start"), col("snapshot_ts"), timedelta(hours=1)) / 24
        ),
        "size": log_gap,
        "is_fresh": has_gap_changed,
        "is_surplus": gap_qty > 0,
        "fresh_size": log_gap * has_gap_changed.cast("int"),
        "is_fresh_surplus": has_gap_changed & (gap_qty > 0),
        "follows_match": col("gap_before").eqNullSafe(0),
        "equals_book_move": gap_qty == -col("book_move"),
        "equals_waiting": gap_qty == col("waiting_qty"),
        "has_waiting": col("waiting_qty") != 0,
        "has_no_physical": gap_qty == -col("book_qty"),
        "lost_all_physical": has_gap_changed & (gap_qty == -col("book_qty")),
        "cadence": col("cadence"),
    }
    cleared = _outcome_label(zero_if_null("gap_after") == 0)
    samples = materialize(
        add_run_start(_build_observations(history).where(gap_qty != 0))
        .withColumns({**features, "cleared": cleared})
        .select(*SNAPSHOT_KEY, "prod_cd", "next_ts", "gap_qty", *features, "cleared"),
        "cases",
    )
    probability = fit_logistic_regression(
        samples.where(_is_training_row(cutoff)), "cleared", list(features)
    )
    return samples.where(_is_prediction_row(cutoff)).select(
        *SNAPSHOT_KEY,
        "prod_cd",
        "gap_qty",
        "cleared",
        probability.alias("clear_chance"),
    )


def _build_observations(history: DataFrame) -> DataFrame:
    """Return product totals per snapshot with lag and lead values. ``cadence`` reflects the branch's snapshot interval."""
    interval_hours = elapsed(col("previous_ts"), col("snapshot_ts"), timedelta(hours=1))
    avg_interval_hours = coalesce(avg(interval_hours).over(calendar_window()), lit(24))
    return build_product_series(
        Timeline.whole(history).annotate(cadence=log1p(avg_interval_hours)),
        gap_qty=F.sum(gap()),
        book_qty=F.sum("cms_qty"),
        waiting_qty=F.sum("waiting_qty"),
        brand_key=F.min(xxhash64("brand_nm")),
    ).withColumns(
        {
            "gap_before": previous_snapshot_value("gap_qty"),
            "gap_after": next_snapshot_value("gap_qty"),
            "book_move": zero_if_null(
                col("book_qty") - previous_snapshot_value("book_qty")
            ),
        }
    )


def _add_peer_rates(samples: DataFrame, cutoff: datetime) -> DataFrame:
    """Target-encode branch, brand and product with their smoothed log drift rates before the cutoff.

    Samples from the row's own branch-product pair are excluded to prevent target leakage.
    """
    group_totals = [
        samples.groupBy(group).agg(_training_totals(cutoff).alias("peer_record"))
        for group in PEER_GROUPS
    ]
    materialized = run_concurrently(
        samples.sparkSession,
        *[partial(materialize, totals, "peers") for totals in group_totals],
    )
    own_totals = col("own_record")
    peer_totals = col("peer_record")
    rate = _smoothed_log_rate(
        peer_totals["events"] - own_totals["events"],
        peer_totals["cases"] - own_totals["cases"],
    )
    for group, totals in zip(PEER_GROUPS, materialized, strict=True):
        samples = (
            samples.join(totals, group)
            .withColumn(f"{group}_rate", rate)
            .drop("peer_record")
        )
    return samples


def _training_totals(cutoff: datetime, window: WindowSpec | None = None) -> Column:
    conditions = {
        "cases": _is_training_row(cutoff),
        "events": _is_training_row(cutoff) & (col("drifted") == 1),
    }
    totals = {name: count_if(condition) for name, condition in conditions.items()}
    return struct(
        *[
            (total.over(window) if window else total).alias(name)
            for name, total in totals.items()
        ]
    )


def _cumulative_count(condition: Column) -> Column:
    return count_if(condition).over(cumulative_product_window())


def _smoothed_log_rate(event_count: Column, sample_count: Column) -> Column:
    return log((event_count + 1) / (sample_count + PRIOR_CASES))


def _outcome_label(outcome: Column) -> Column:
    return when(col("next_ts").isNotNull(), outcome.cast("int"))


def _is_training_row(cutoff: datetime) -> Column:
    return col("next_ts") < timestamp_ntz_lit(cutoff)


def _is_prediction_row(cutoff: datetime) -> Column:
    return col("snapshot_ts") >= timestamp_ntz_lit(cutoff)
