"""Stock adjustments and transfers that would close gaps, proposed for manual approval.

Nothing is proposed when warehouse stock is unknown, meaning it is null or the snapshot has no warehouse stock for any
product. In the latter case the branch counts no locations, so its entire book stock would look like a shortage.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    desc,
    expr,
    last,
    lead,
    lit,
    when,
)

from tallyhouse.functions.accuracy import gap
from tallyhouse.functions.times import elapsed
from tallyhouse.operators.series import PRODUCT_KEY, add_run_start, build_product_series
from tallyhouse.operators.snapshots import SNAPSHOT_KEY, get_latest_snapshot_rows
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.scratch import materialize


def propose_adjustments(history: DataFrame, min_days: int = 7) -> DataFrame:
    """Propose an ``adjustment_qty`` for each open gap that is unchanged for ``min_days`` with no pending stock.

    A gap that stays constant through a week of movements is not a timing difference, so the book stock is wrong.
    """
    is_settled = _has_wms_qty() & (F.sum("waiting_qty") == 0)
    series = build_product_series(
        Timeline.whole(history),
        book_qty=F.sum("cms_qty"),
        adjustment_qty=F.sum(gap()),
        is_at_rest=is_settled,
    )
    wms_snapshots = materialize(
        history.where("wms_qty != 0").select(*SNAPSHOT_KEY).distinct(), "measured"
    )
    gaps = series.where("is_at_rest AND adjustment_qty != 0").join(
        wms_snapshots, SNAPSHOT_KEY
    )
    days_unchanged = elapsed(col("run_start"), col("snapshot_ts"), timedelta(days=1))
    return (
        add_run_start(gaps, col("adjustment_qty"))
        .where(col("next_ts").isNull() & (days_unchanged >= min_days))
        .select(
            *PRODUCT_KEY,
            "book_qty",
            "adjustment_qty",
            col("run_start").alias("since_ts"),
        )
    )


def propose_transfers(
    history: DataFrame, max_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Propose intra-company book transfers from current shortages (``from_branch``) to surpluses (``to_branch``).

    A branch is excluded if its latest snapshot is more than ``max_age`` older than its company's latest.

    Each product's shortages and surpluses are accumulated separately, largest first, into running-total intervals.
    Each shortage/surplus overlap is one transfer. This yields fewer transfers than gaps without a pairwise search.
    """
    key_cols = ["comp_cd", "prod_cd"]
    abs_gap = F.abs("gap_qty")
    is_short = col("gap_qty") < 0
    cumulative_window = Window.partitionBy(*key_cols, is_short).orderBy(
        abs_gap.desc(), "branch_cd"
    )
    reverse_window = Window.partitionBy(*key_cols).orderBy(desc("ends_at"), "branch_cd")

    def backfill(condition: Column, col_name: str) -> Column:
        return last(when(condition, col(col_name)), ignorenulls=True).over(
            reverse_window
        )

    return (
        _get_current_gaps(history, max_age)
        .repartition(*key_cols)
        .withColumn("ends_at", F.sum(abs_gap).over(cumulative_window))
        .select(
            *key_cols,
            backfill(is_short, "branch_cd").alias("from_branch"),
            backfill(~is_short, "branch_cd").alias("to_branch"),
            (col("ends_at") - lead("ends_at", default=0).over(reverse_window)).alias(
                "transfer_qty"
            ),
            backfill(is_short, "snapshot_ts").alias("from_snapshot_ts"),
            backfill(~is_short, "snapshot_ts").alias("to_snapshot_ts"),
        )
        .where("transfer_qty > 0 AND from_branch IS NOT NULL AND to_branch IS NOT NULL")
    )


def _get_current_gaps(history: DataFrame, max_age: timedelta) -> DataFrame:
    """Return the known gaps in the latest snapshots, skipping snapshots that are stale or have no warehouse stock."""
    totals = (
        get_latest_snapshot_rows(history)
        .groupBy("comp_cd", *SNAPSHOT_KEY, "prod_cd")
        .agg(
            F.sum(gap()).alias("gap_qty"),
            _has_wms_qty().alias("is_known"),
            expr("bool_or(wms_qty != 0) AS is_stocked"),
        )
    )
    totals = materialize(totals, "gaps")
    snapshots = totals.groupBy("comp_cd", *SNAPSHOT_KEY).agg(
        bool_or("is_stocked").alias("is_stocked")
    )
    is_recent = col("snapshot_ts") >= F.max("snapshot_ts").over(
        Window.partitionBy("comp_cd")
    ) - lit(max_age)
    is_usable = is_recent & bool_or("is_stocked").over(Window.partitionBy("branch_cd"))
    usable_snapshots = snapshots.withColumn("is_usable", is_usable).where("is_usable")
    return totals.where("is_known AND gap_qty != 0").join(
        usable_snapshots, ["comp_cd", "branch_cd"], "left_semi"
    )


def _has_wms_qty() -> Column:
    return bool_and(col("wms_qty").isNotNull())
