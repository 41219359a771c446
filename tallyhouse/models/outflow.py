"""Forecast book stock outflow per product.

Most products have intermittent demand, so the size and frequency of stock decreases are estimated separately, as in
Croston's method (Operational Research Quarterly, 1972). The forecast is the typical outflow rather than the mean: it
is zero for a product that is more likely than not to have no demand.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, when

from tallyhouse.functions.accuracy import zero_if_null
from tallyhouse.functions.times import elapsed, timestamp_ntz_lit
from tallyhouse.operators.series import (
    PRODUCT_KEY,
    previous_snapshot_value,
    build_product_series,
)
from tallyhouse.operators.timeline import Timeline

# Under a Poisson model, the probability of at least one decrease exceeds 0.5 above this expected count.
EVEN_ODDS = math.log(2)


def forecast_outflow(
    history: DataFrame, start: datetime, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the forecast and actual outflow over the ``horizon`` beginning at ``start``.

    The result has one row per product in its branch's last snapshot before ``start``. Forecasts use only data from
    before ``start``. ``is_observed`` is true if the branch has a snapshot within the horizon to evaluate against.
    """
    snapshot_ts = col("snapshot_ts")
    is_past = snapshot_ts < timestamp_ntz_lit(start)
    timeline = Timeline.whole(
        history.where(snapshot_ts < timestamp_ntz_lit(start + horizon))
    ).annotate(
        is_past=is_past,
        is_last=is_past
        & coalesce(col("next_ts") >= timestamp_ntz_lit(start), lit(True)),
        horizons=elapsed(col("previous_ts"), snapshot_ts, timedelta(seconds=1))
        / horizon.total_seconds(),
    )
    typical_outflow = when(
        col("expected_falls") > EVEN_ODDS, col("expected_falls") * col("fall_size")
    )
    return _aggregate_by_product(_build_stock_changes(timeline)).select(
        *PRODUCT_KEY,
        "book_qty",
        "actual_outflow",
        (zero_if_null(typical_outflow) + zero_if_null("doubled_qty")).alias(
            "forecast_outflow"
        ),
        "is_observed",
    )


def _build_stock_changes(timeline: Timeline) -> DataFrame:
    """Compute book stock decreases between snapshots and flag the intervals usable for estimating demand.

    A duplicated export row temporarily doubles the book stock, so intervals where the row count changes are not usable.
    """
    return build_product_series(
        timeline, book_qty=F.sum("cms_qty"), rows=count("*")
    ).withColumns(
        {
            "fall": greatest(
                previous_snapshot_value("book_qty") - col("book_qty"), lit(0)
            ),
            "shows_demand": col("is_past")
            & (previous_snapshot_value("rows") == col("rows")),
        }
    )


def _aggregate_by_product(stock_changes: DataFrame) -> DataFrame:
    """Aggregate demand statistics per branch and product.

    ``doubled_qty`` is the stock from rows in excess of the product's usual row count, which is expected to disappear.
    """
    return (
        stock_changes.groupBy(*PRODUCT_KEY)
        .agg(
            expr("max(book_qty) FILTER (WHERE is_last) AS book_qty"),
            expr("max(rows) FILTER (WHERE is_last) AS last_rows"),
            expr("round(avg(rows) FILTER (WHERE is_past)) AS usual_rows"),
            expr("count_if(shows_demand AND fall > 0) AS falls"),
            expr("avg(fall) FILTER (WHERE shows_demand AND fall > 0) AS fall_size"),
            expr("sum(horizons) FILTER (WHERE shows_demand) AS horizons"),
            expr("sum(if(is_past, 0, fall)) AS actual_outflow"),
            expr("bool_or(is_last AND next_ts IS NOT NULL) AS is_observed"),
        )
        .where("book_qty IS NOT NULL")
        .selectExpr(
            "*",
            "try_divide(falls, horizons) AS expected_falls",
            "greatest(book_qty, 0) * greatest(1 - usual_rows / last_rows, 0) AS doubled_qty",
        )
    )
