"""Tests for product series with heavily duplicated rows: isolating hot keys must not sort the history or drop rows."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.operators import timeline
from tallyhouse.operators.series import build_product_series, aggregate_product_totals
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans import copies
from tallyhouse.queries import insights
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.effort import executed_plans
from tests.support.tables import day, history, make_stock_row, write_table

ROWS = [
    make_stock_row(day_no, f"P{i}", 9 - day_no, 9 - day_no + (i * day_no % 7 == 1) * 30)
    for i in range(20)
    for day_no in range(-6, 4)
]
DUPLICATE_ROWS = [make_stock_row(1, "P1", 2, 1)] * 6000 + [
    make_stock_row(2, "P1", 1, 1),
    make_stock_row(-1, "P2", 1, 3),
    make_stock_row(1, None, 1, 2),
] * 2000


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "query",
    [
        insights.monthly_stock_statement,
        insights.mismatch_recovery_model,
        insights.gap_outliers,
        insights.accuracy_band_transitions,
        insights.mismatch_episodes,
        insights.assortment_churn,
    ],
)
def test_hot_keys_are_isolated_without_sorting_history(
    spark, tmp_path, monkeypatch, query
):
    write_table(
        tmp_path / "stock_history.parquet", "stock_history", ROWS + DUPLICATE_ROWS
    )
    with monkeypatch.context() as no_isolation_patch:
        no_isolation_patch.setattr(copies, "PROBE_HITS", len(DUPLICATE_ROWS))
        expected = collect_tuples(query(spark, str(tmp_path)))
    assert expected
    monkeypatch.setattr(timeline, "MAX_BROADCAST_REPEATS", 2, raising=False)
    with executed_plans(spark) as plans:
        assert_same_rows(query(spark, str(tmp_path)), expected)
    assert set(re.findall(r"(\w+Join) .*Left(?:Anti|Semi)", "".join(plans))) == {
        "BroadcastHashJoin"
    }


def test_most_duplicated_key_is_isolated_first(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_BROADCAST_REPEATS", 1)
    full_timeline = Timeline.whole(history(spark, *ROWS, *DUPLICATE_ROWS))
    assert collect_tuples(full_timeline.most_repeated) == [(0, day(1), "P1")]
    assert set(collect_tuples(full_timeline.crowded)) == {
        (0, "P1"),
        (0, "P2"),
        (0, None),
    }


@pytest.mark.parametrize("listed", [1, 3, 100])
def test_each_row_is_counted_once_regardless_of_hot_key_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(timeline, "MAX_BROADCAST_REPEATS", listed)
    history_df = history(spark, *ROWS, *DUPLICATE_ROWS)
    measures = {"book": F.sum("cms_qty"), "rows": count("*")}
    expected_df = aggregate_product_totals(history_df, **measures)
    assert_same_rows(
        build_product_series(Timeline.whole(history_df), **measures).select(
            *expected_df.columns
        ),
        expected_df,
    )
