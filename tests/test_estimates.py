"""Tests that sketch estimates match exact results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tallyhouse.analytics.trends import estimate_rolling_product_counts
from tallyhouse.queries import insights
from tallyhouse.queries.sql import prepend_dependencies
from tests.support.compare import connect_duckdb, collect_tuples
from tests.support.tables import history, make_stock_row

GAP_SIZES_SQL = """
SELECT branch_cd, coalesce(month, 'all'), list(size)
FROM (
    SELECT *, strftime(snapshot_ts, '%Y-%m') AS month, abs(coalesce(wms_qty, 0) + waiting_qty - cms_qty) AS size
    FROM stock_history
)
WHERE size > 0
GROUP BY branch_cd, ROLLUP (month)
"""
TRAILING_COUNTS_SQL = """-- uses: scored_history
SELECT d.branch_cd, d.day, count(*), count(DISTINCT prod_cd), count(DISTINCT prod_cd) FILTER (accuracy < 100)
FROM (SELECT DISTINCT branch_cd, snapshot_ts::DATE AS day FROM stock_history) d
JOIN scored_history h ON h.branch_cd = d.branch_cd AND h.snapshot_ts::DATE BETWEEN d.day - 27 AND d.day
GROUP BY ALL
"""


def test_gap_quantiles(spark, data_dir):
    exact_gap_sizes = {
        (branch, month): np.array(sizes)
        for branch, month, sizes in connect_duckdb(data_dir)
        .sql(GAP_SIZES_SQL)
        .fetchall()
    }
    actual = collect_tuples(insights.approx_gap_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(exact_gap_sizes)
    for branch, month, row_count, max_gap, *estimates in actual:
        sizes = exact_gap_sizes[branch, month]
        assert (row_count, max_gap) == (len(sizes), sizes.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in sizes
            assert (
                (sizes < estimate).mean() - 0.005
                <= quantile
                <= (sizes <= estimate).mean() + 0.005
            )


def test_trailing_product_counts(spark, data_dir):
    exact_counts = sorted(
        connect_duckdb(data_dir)
        .sql(prepend_dependencies(TRAILING_COUNTS_SQL))
        .fetchall()
    )
    for actual, expected in zip(
        sorted(collect_tuples(insights.approx_mismatched_products(spark, data_dir))),
        exact_counts,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_high_cardinality_estimates_ignore_row_order_and_duplicates(spark):
    codes = explode(sequence(lit(1), lit(60_000)))
    history_df = history(
        spark, make_stock_row(1, "", 1, 1), make_stock_row(29, "", 2, 1)
    ).withColumn("number", codes)
    history_df = history_df.withColumn("prod_cd", col("number").cast("string"))
    estimates = sorted(
        collect_tuples(estimate_rolling_product_counts(history_df).drop("row_count"))
    )
    assert estimates == sorted(
        collect_tuples(
            estimate_rolling_product_counts(
                history_df.union(history_df).repartition(3)
            ).drop("row_count")
        )
    )
    assert np.allclose(
        [row[2:] for row in estimates], [(60_000, 0), (60_000, 60_000)], rtol=0.03
    )
