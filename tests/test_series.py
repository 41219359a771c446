"""Tests that product series scale by adding partitions, with bounded partition sizes and unchanged results."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.history_tables import extend_stock_versions
from tallyhouse.operators import series
from tallyhouse.operators.timeline import Timeline
from tallyhouse.queries import drift, insights
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.effort import executed_plans
from tests.support.tables import create_df, history, make_stock_row, write_table

ROWS = [
    make_stock_row(day, f"P{i}", 9 - day, 9 - day + (i * day % 7 == 1) * 30)
    for i in range(120)
    for day in range(-6, 4)
]


def get_product_shuffle_partition_counts(plans: list[str]) -> set[int]:
    return set(
        map(
            int,
            re.findall(
                r"hashpartitioning\(branch_cd#\w+, prod_cd#\w+, (\d+)\)", "".join(plans)
            ),
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        drift.stock_versions,
        insights.stock_outflow_forecast,
        insights.monthly_stock_statement,
        insights.mismatch_recovery_model,
        insights.gap_outliers,
        insights.abc_accuracy,
        insights.accuracy_band_transitions,
        insights.mismatch_episodes,
        insights.assortment_churn,
    ],
)
def test_partition_count_scales_with_history_size(spark, tmp_path, monkeypatch, query):
    write_table(tmp_path / "stock_history.parquet", "stock_history", ROWS)
    expected = collect_tuples(query(spark, str(tmp_path)))
    assert expected
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100, raising=False)
    with executed_plans(spark) as plans:
        assert_same_rows(query(spark, str(tmp_path)), expected)
    assert max(get_product_shuffle_partition_counts(plans)) == len(ROWS) / 100


@pytest.mark.parametrize("has_crowded", [False, True])
@pytest.mark.parametrize("calendar_join", ["broadcast", "merge"])
def test_series_partitions_are_not_skewed(
    spark, monkeypatch, has_crowded, calendar_join
):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100, raising=False)
    timeline = Timeline.whole(history(spark, *ROWS))
    skewed_keys_df = (
        create_df(spark, "branch_cd bigint, prod_cd string", [(0, "P1")])
        if has_crowded
        else None
    )
    timeline = replace(
        timeline, crowded=skewed_keys_df, calendar=timeline.calendar.hint(calendar_join)
    )
    series_df = series.build_product_series(timeline, book=F.sum("cms_qty")).select(
        series.next_snapshot_value("book")
    )
    partition_sizes = series_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == len(ROWS)
    assert max(partition_sizes) <= 200


def test_partition_count_accounts_for_stored_versions(spark, tmp_path, monkeypatch):
    extend_stock_versions(
        history(spark, *[make_stock_row(1, f"P{i}", 1, 1) for i in range(1199)]),
        str(tmp_path),
    )
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100, raising=False)
    with executed_plans(spark) as plans:
        versions_df = extend_stock_versions(
            history(spark, make_stock_row(2, "P0", 1, 1)), str(tmp_path)
        )
    assert max(get_product_shuffle_partition_counts(plans)) == 12
    assert collect_tuples(versions_df.where("valid_to IS NULL"), "prod_cd") == [("P0",)]


def test_timeline_does_not_double_count_rows_of_skewed_products(spark):
    timeline = Timeline.whole(
        history(spark, *ROWS, *[make_stock_row(1, "BOX", 1, 1)] * 3000)
    )
    assert collect_tuples(timeline.crowded) == [(0, "BOX")]
    assert timeline.row_count == len(ROWS) + 3000
    assert Timeline.whole(history(spark)).row_count == 0
