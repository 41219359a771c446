"""Tests for snapshot comparison: a hand-computed example, invariants, and skewed product keys."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.analytics import drift_patterns
from tallyhouse.jobs.reporting import DriftReports
from tallyhouse.operators import drift, reports
from tallyhouse.operators.comparison import compare, compare_history, compare_latest
from tallyhouse.operators.series import build_product_series
from tallyhouse.operators.snapshots import PAIR_KEY, SNAPSHOT_KEY
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.copies import COPIES_COLUMN, expand_duplicates
from tallyhouse.queries.parameters import REPORT_SETTINGS
from tallyhouse.queries.sql import load_statement
from tallyhouse.sources.tables import read_history
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.messy import CODES
from tests.support.tables import (
    DRIFT_EXAMPLE_ROWS,
    day,
    create_df,
    history,
    make_stock_row,
)


@pytest.fixture(scope="module")
def timelines(spark, messy_dir) -> tuple[Timeline, Timeline]:
    """Return a baseline timeline and a copy with every other product marked as a skewed key."""
    baseline_timeline = Timeline.whole(read_history(spark, messy_dir))
    assert baseline_timeline.crowded is None
    skewed_keys = [(branch, code) for branch in range(4) for code in CODES[::2]]
    return baseline_timeline, replace(
        baseline_timeline,
        crowded=create_df(spark, "branch_cd bigint, prod_cd string", skewed_keys),
    )


def test_ranks_changes_in_example_snapshots(spark):
    changes = drift.materialize_changes(
        compare_latest(history(spark, *DRIFT_EXAMPLE_ROWS)), ["branch_cd"]
    )
    ranked_df = drift.rank_changes(changes, ["branch_cd"]).withColumn(
        "change", F.round("change", 1)
    )
    assert sorted(
        collect_tuples(
            ranked_df, "rank_no", "prod_cd", "change", "direction", "direction_rank"
        )
    ) == [
        (1, "P007", -93.8, "decrease", 1),
        (2, "P006", 66.7, "increase", 1),
        (3, "P002", -20.0, "decrease", 2),
        (4, "P003", 20.0, "increase", 2),
        (5, "P009", -0.1, "decrease", 3),
    ]


def test_summarizes_drift_in_example_snapshots(spark):
    (summary,) = collect_tuples(
        drift.summarize_drift(
            compare_history(history(spark, *DRIFT_EXAMPLE_ROWS)), PAIR_KEY
        ),
        *drift.SUMMARY_MEASURES,
    )
    assert summary == pytest.approx((9, 5, 2, 3, 500 / 9, 40.12, 93.8, 0.1))


def test_swapping_snapshots_negates_differences(spark):
    swapped_rows = [
        (*row[:2], day(3) - (row[2] - day(0)), *row[3:]) for row in DRIFT_EXAMPLE_ROWS
    ]
    forward_df = compare_history(history(spark, *DRIFT_EXAMPLE_ROWS)).select(
        "prod_cd", "change", "cms_diff", "is_changed"
    )
    backward_df = compare_history(history(spark, *swapped_rows)).selectExpr(
        "prod_cd", "-change", "-cms_diff", "is_changed"
    )
    assert_same_rows(forward_df, backward_df)


def test_reappearing_product_is_reported_as_removed_then_added(spark):
    rows = [
        make_stock_row(1, "A", 2, 1, name="old"),
        make_stock_row(2, "B", 1, 1),
        make_stock_row(3, "B", 1, 1),
        make_stock_row(4, "A", 2, 1, name="new"),
    ]
    changes_df = drift.filter_changed_rows(compare_history(history(spark, *rows)))
    assert sorted(
        collect_tuples(
            changes_df, "snapshot_ts", "prod_nm_yesterday", "prod_nm", "change"
        )
    ) == [
        (day(2), "old", None, 50.0),
        (day(4), None, "new", -50.0),
    ]


def test_skew_handling_preserves_comparison(timelines):
    baseline_df, skewed_df = map(compare, timelines)
    assert COPIES_COLUMN in skewed_df.columns
    assert_same_rows(
        expand_duplicates(skewed_df).select(*baseline_df.columns), baseline_df
    )


def test_skew_handling_preserves_series(timelines):
    assert_same_rows(
        *[
            build_product_series(timeline, book=F.sum("cms_qty"), rows=count("*"))
            for timeline in timelines
        ]
    )


def test_skew_handling_preserves_ranks(timelines):
    ranked_dfs = [
        drift.rank_changes(
            drift.materialize_changes(compare(timeline), SNAPSHOT_KEY), SNAPSHOT_KEY
        )
        for timeline in timelines
    ]
    assert_same_rows(*ranked_dfs)


def test_skew_handling_preserves_reports(timelines, messy_dir):
    _, skewed_timeline = timelines
    drift_reports = DriftReports.build(
        compare(skewed_timeline), skewed_timeline.pairs, "branch_cd", REPORT_SETTINGS
    )
    assert_matches_sql(
        reports.assemble_report_bodies(drift_reports.sheets, SNAPSHOT_KEY),
        load_statement("report_documents"),
        messy_dir,
    )


@pytest.mark.parametrize(
    "name", ["chronic_drifters", "unreported_gap_moves", "drift_by_moving_side"]
)
def test_skew_handling_preserves_drift_patterns(timelines, messy_dir, name):
    _, skewed_timeline = timelines
    assert_matches_sql(
        getattr(drift_patterns, name)(compare(skewed_timeline)),
        load_statement(name),
        messy_dir,
    )


def test_counts_many_to_many_join_rows_without_materializing_them(spark):
    product_df = history(
        spark, make_stock_row(1, "BOX", 4, 4), make_stock_row(2, "BOX", 4, 2)
    )
    duplicates_df = expand_duplicates(product_df.withColumn(COPIES_COLUMN, lit(60_000)))
    summary_df = drift.summarize_drift(
        compare_history(
            duplicates_df.union(history(spark, make_stock_row(2, "A", 1, 1)))
        ),
        PAIR_KEY,
    )
    assert collect_tuples(summary_df, "total", "decreased", "avg_change") == [
        (3_600_000_001, 3_600_000_000, 50.0)
    ]
