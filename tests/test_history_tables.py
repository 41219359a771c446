"""Tests for the incrementally maintained tables derived from stock history."""

import pytest
from pyspark.sql.functions import col

from tallyhouse.folders import Folder
from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.jobs.history_tables import (
    extend_stock_versions,
    merge_current_stock,
    replay_drift,
)
from tallyhouse.queries.sql import load_statement
from tallyhouse.sinks import stored_tables
from tallyhouse.sources.tables import read_history
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.tables import day, history, make_stock_row


def test_replay_removes_stale_drift_rows(spark, tmp_path):
    december_rows = [make_stock_row(-1, "A", 2, 2), make_stock_row(0, "A", 2, 1)]
    first_run_df = replay_drift(
        history(spark, *december_rows, make_stock_row(1, "A", 2, 2)), str(tmp_path)
    )
    assert sorted(collect_tuples(first_run_df, "snapshot_month", "change")) == [
        ("2025-12", -50.0),
        ("2026-01", 50.0),
    ]
    second_run_df = replay_drift(
        history(spark, *december_rows, make_stock_row(1, "A", 2, 1)), str(tmp_path)
    )
    assert collect_tuples(second_run_df, "snapshot_month", "change") == [
        ("2025-12", -50.0)
    ]


def test_merge_is_idempotent_and_ignores_older_snapshots(spark, tmp_path):
    def merge(*rows: tuple) -> dict[str, str]:
        return dict(
            collect_tuples(
                merge_current_stock(history(spark, *rows), str(tmp_path)),
                "prod_cd",
                "action",
            )
        )

    older_rows = (
        make_stock_row(1, "gone", 1, 1),
        make_stock_row(1, "same", 1, None),
        make_stock_row(1, "moved", 1, None),
    )
    newer_rows = (
        make_stock_row(2, "new", 1, 1),
        make_stock_row(2, "same", 1, None),
        make_stock_row(2, "moved", 1, 0),
    )
    merge(*older_rows, make_stock_row(1, "elsewhere", 1, 1, branch=1))
    assert merge(*newer_rows) == {
        "gone": "delete",
        "same": "keep",
        "moved": "update",
        "new": "insert",
    }
    assert set(merge(*newer_rows).values()) == {"keep"}
    assert merge(*older_rows) == {}
    current_stock_df = stored_tables.current_stock(spark, str(tmp_path)).read()
    assert dict(collect_tuples(current_stock_df, "prod_cd", "wms_qty")) == {
        "new": 1,
        "same": None,
        "moved": 0,
        "elsewhere": 1,
    }


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    merge_current_stock(history(spark, make_stock_row(1, "A", 1, 1)), str(tmp_path))
    monkeypatch.setattr(Folder, "add_file", raise_interrupted)
    with pytest.raises(InterruptedError):
        merge_current_stock(history(spark, make_stock_row(2, "B", 1, 1)), str(tmp_path))
    assert collect_tuples(
        stored_tables.current_stock(spark, str(tmp_path)).read(), "prod_cd"
    ) == [("A",)]


def test_versioning_late_snapshot_requires_all_subsequent_snapshots(
    spark, messy_dir, tmp_path
):
    history_df = read_history(spark, messy_dir)
    snapshot_ts = col("snapshot_ts")
    late_snapshot_ts = timestamp_ntz_lit(day(-20))
    extend_stock_versions(
        history_df.where(snapshot_ts != late_snapshot_ts), str(tmp_path)
    )
    with pytest.raises(ValueError, match="is needed too"):
        extend_stock_versions(
            history_df.where(snapshot_ts == late_snapshot_ts), str(tmp_path)
        )
    versions_df = extend_stock_versions(
        history_df.where(snapshot_ts >= late_snapshot_ts), str(tmp_path)
    )
    assert_matches_sql(versions_df, load_statement("stock_versions"), messy_dir)
