"""Tests that the history-calendar join keeps partitions small and results unchanged regardless of snapshot count."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import timeline
from tallyhouse.operators.series import build_product_series
from tallyhouse.operators.timeline import Timeline
from tallyhouse.queries import drift, insights
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.effort import executed_plans
from tests.support.tables import history, make_stock_row, write_table

ROWS = [
    make_stock_row(
        day, f"P{product_no}", 9 - day, 9 - day + (product_no * day % 7 == 1) * 30
    )
    for product_no in range(120)
    for day in range(-6, 4)
]


@pytest.fixture
def no_automatic_broadcast(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def lower_rows_per_task(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(timeline, "MAX_BROADCAST_SNAPSHOTS", 1, raising=False)
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100, raising=False)


@pytest.mark.parametrize(
    "query",
    [
        drift.drift_summary,
        insights.drift_root_cause_model,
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
def test_large_calendar_join_scales_partitions_with_row_count(
    spark, tmp_path, monkeypatch, no_automatic_broadcast, query
):
    write_table(tmp_path / "stock_history.parquet", "stock_history", ROWS)
    expected = collect_tuples(query(spark, str(tmp_path)))
    assert expected
    lower_rows_per_task(monkeypatch)
    with executed_plans(spark) as plans:
        assert_same_rows(query(spark, str(tmp_path)), expected)
    assert not re.search(r"SortMergeJoin \[branch_cd#\w+, snapshot_ts#", "".join(plans))
    partition_counts = re.findall(
        r"hashpartitioning\(branch_cd#\w+, snapshot_ts#\w+, _part#\w+, (\d+)\)",
        "".join(plans),
    )
    assert set(map(int, partition_counts)) == {len(ROWS) / 100}


def test_small_calendar_join_does_not_shuffle_history(spark, no_automatic_broadcast):
    full_timeline = Timeline.whole(history(spark, *ROWS))
    with executed_plans(spark) as plans:
        assert len(
            collect_tuples(build_product_series(full_timeline, book=F.sum("cms_qty")))
        ) == len(ROWS)
    assert re.findall(r"hashpartitioning\(branch_cd#\w+, (\w+)#", "".join(plans)) == [
        "prod_cd"
    ]


def test_large_snapshot_is_split_across_partitions(
    spark, monkeypatch, no_automatic_broadcast
):
    lower_rows_per_task(monkeypatch)
    full_timeline = Timeline.whole(
        history(
            spark,
            *[make_stock_row(1, f"P{product_no}", 1, 1) for product_no in range(1199)],
            make_stock_row(2, None, 1, 1),
        )
    )
    partition_sizes = (
        full_timeline.dated(full_timeline.rows).rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 1200
    assert max(partition_sizes) <= 300
