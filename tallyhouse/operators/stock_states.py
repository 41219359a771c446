"""Track product states (the three quantities summed per product) over time as merge actions or validity periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, when

from tallyhouse.operators.series import (
    PRODUCT_KEY,
    next_snapshot_value,
    previous_snapshot_value,
    ordered_product_window,
    build_product_series,
    aggregate_product_totals,
)
from tallyhouse.operators.snapshots import QUANTITIES
from tallyhouse.operators.timeline import Timeline


def aggregate_product_states(history: DataFrame) -> DataFrame:
    """Sum quantities to one state per snapshot and product. A quantity that is null in every row stays null."""
    return aggregate_product_totals(
        history, **{name: F.sum(name) for name in QUANTITIES}
    )


def build_state_series(timeline: Timeline) -> DataFrame:
    """Return ``aggregate_product_states`` as a time series; see ``operators.series``."""
    return build_product_series(timeline, **{name: F.sum(name) for name in QUANTITIES})


def derive_merge_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Derive each product's action (insert, update, delete or keep) for merging ``source`` states into ``target``."""
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old == new, "keep")
        .otherwise("update")
    )
    return (
        target.select(*PRODUCT_KEY, struct(*QUANTITIES).alias("old"))
        .join(
            source.select(*PRODUCT_KEY, struct(*QUANTITIES).alias("new")),
            PRODUCT_KEY,
            "full_outer",
        )
        .select(*PRODUCT_KEY, action.alias("action"), "new.*")
    )


def build_validity_periods(series: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with the same state into one SCD Type 2 row.

    Each state in ``series`` is valid from its ``snapshot_ts`` until its ``next_ts``, so ``valid_to`` is the first
    snapshot after the period.
    """
    state = struct(*QUANTITIES)
    snapshot_ts = col("snapshot_ts")
    is_start = ~previous_snapshot_value(state).eqNullSafe(state)
    is_end = ~next_snapshot_value(state).eqNullSafe(state)
    return (
        series.withColumns({"opens": is_start, "closes": is_end})
        .where("opens OR closes")
        .withColumn(
            "valid_from",
            when(col("opens"), snapshot_ts).otherwise(
                lag(snapshot_ts).over(ordered_product_window())
            ),
        )
        .where("closes")
        .select(
            *PRODUCT_KEY, "valid_from", col("next_ts").alias("valid_to"), *QUANTITIES
        )
    )
