"""Analysis of assortment churn and book stock movements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    stack,
    struct,
    to_date,
    trunc,
    when,
)

from tallyhouse.functions.accuracy import (
    EXACT_MATCH_SCORE,
    export_accuracy,
    mean_score,
    zero_if_null,
    to_tenths,
)
from tallyhouse.functions.times import month_key
from tallyhouse.operators.series import (
    PRODUCT_KEY,
    next_snapshot_value,
    previous_snapshot_value,
    ordered_product_window,
    build_product_series,
)
from tallyhouse.operators.snapshots import SNAPSHOT_KEY
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.ranking import add_preceding_totals
from tallyhouse.plans.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative outflow percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def compute_assortment_churn(history: DataFrame) -> DataFrame:
    """Count the retained, new, returning and removed products for each pair of consecutive snapshots."""
    arrival = (
        when(previous_snapshot_value("mismatched").isNotNull(), "kept")
        .when(lag("snapshot_ts").over(ordered_product_window()).isNotNull(), "returned")
        .when(col("previous_ts").isNotNull(), "new")
    )
    departure = when(
        col("next_ts").isNotNull() & next_snapshot_value("mismatched").isNull(),
        "removed",
    )
    events = stack(lit(2), "snapshot_ts", "arrival", "next_ts", "departure")
    event = col("event")
    return (
        build_product_series(
            Timeline.whole(history),
            mismatched=bool_or(export_accuracy() < EXACT_MATCH_SCORE),
        )
        .withColumns({"arrival": arrival, "departure": departure})
        .select("branch_cd", "mismatched", events.alias("snapshot_ts", "event"))
        .where(event.isNotNull())
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *[
                count_if(event == kind).alias(f"{kind}_count")
                for kind in ("kept", "new", "returned", "removed")
            ],
            count_if((event == "removed") & col("mismatched")).alias(
                "removed_mismatched"
            ),
        )
    )


def build_monthly_statement(history: DataFrame) -> DataFrame:
    """Return opening book stock, inflow, outflow and closing stock per branch, month and product. Absence counts as 0.

    A month's opening balance comes from the last snapshot before it. Each row posts the delta to the next snapshot in
    that snapshot's month. If the product has just been listed, the row also posts its initial stock in its own month.
    """
    book_qty = col("book_qty")
    month = col("month")
    next_month = col("next_month")
    is_first = col("previous_ts").isNull()
    is_month_end = ~month.eqNullSafe(next_month)
    is_added = ~is_first & col("book_before").isNull()
    entries = array(
        _ledger_entry(
            month,
            when(is_first, book_qty),
            when(is_added, book_qty),
            when(is_month_end, book_qty),
        ),
        _ledger_entry(
            next_month,
            when(is_month_end, book_qty),
            zero_if_null("book_after") - book_qty,
            lit(0.0),
        ),
    )
    months = {
        "month": trunc(to_date("snapshot_ts"), "month"),
        "next_month": trunc(to_date("next_ts"), "month"),
    }
    return (
        build_product_series(
            Timeline.whole(history).annotate(**months), book_qty=F.sum("cms_qty")
        )
        .withColumns(
            {
                "book_before": previous_snapshot_value(book_qty),
                "book_after": next_snapshot_value(book_qty),
            }
        )
        .select(*PRODUCT_KEY, inline(entries))
        .where(month.isNotNull())
        .groupBy("branch_cd", month, "prod_cd")
        .agg(
            F.sum("opening").alias("opening_qty"),
            F.sum(greatest("step", lit(0))).alias("in_qty"),
            F.sum(greatest(-col("step"), lit(0))).alias("out_qty"),
            F.sum("closing").alias("closing_qty"),
        )
        .withColumn("month", month_key(month))
        .withColumnRenamed("month", "snapshot_month")
    )


def assign_abc_classes(history: DataFrame) -> DataFrame:
    """Rank and ABC-classify each branch's products by book stock outflow, and include their mean accuracy."""
    book_qty = col("book_qty")
    outflow = col("outflow_qty")
    next_decrease = when(
        col("next_ts").isNotNull(),
        book_qty - zero_if_null(next_snapshot_value(book_qty)),
    )
    initial_decrease = when(
        col("previous_ts").isNotNull() & previous_snapshot_value(book_qty).isNull(),
        -book_qty,
    )
    score_aggs = {"rows": count("*"), "tenths": F.sum(to_tenths(export_accuracy()))}
    products = (
        build_product_series(
            Timeline.whole(history), book_qty=F.sum("cms_qty"), **score_aggs
        )
        .withColumn(
            "fall", greatest(next_decrease, lit(0)) + greatest(initial_decrease, lit(0))
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("fall").alias("outflow_qty"),
            mean_score(F.sum("tenths"), F.sum("rows")).alias("mean_accuracy"),
        )
    )
    products = materialize(products, "outflows")
    branch_totals = materialize(
        products.groupBy("branch_cd").agg(F.sum(outflow).alias("branch_outflow")),
        "totals",
    )
    ranked = add_preceding_totals(
        products,
        ["branch_cd"],
        [-outflow, "prod_cd"],
        {"ranked_before": lit(1), "outflow_before": outflow},
    )
    class_exprs = [
        when(
            (outflow > 0)
            & (col("outflow_before") * 100 < col("branch_outflow") * threshold_pct),
            abc_class,
        )
        for abc_class, threshold_pct in ABC_THRESHOLDS.items()
    ]
    return ranked.join(branch_totals, "branch_cd").select(
        *PRODUCT_KEY,
        outflow,
        (col("ranked_before") + 1).alias("rank_no"),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
        "mean_accuracy",
    )


def _ledger_entry(
    month: Column, opening: Column, delta: Column, closing: Column
) -> Column:
    amounts = {"opening": opening, "step": delta, "closing": closing}
    return struct(
        month.alias("month"),
        *[zero_if_null(amount).alias(name) for name, amount in amounts.items()],
    )
