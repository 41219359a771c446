"""Tests for the CSV file queries against a pure-Python reference implementation."""

import itertools
from collections import defaultdict

import pytest

from tallyhouse.queries import files
from tallyhouse.queries.sql import load_statement
from tests.support import plain_csv
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.tables import read_records

MISSING_COLUMN_DEFAULTS = (None, None, None, 0.0, 0.0, 0.0, 100.0)


@pytest.fixture(scope="module")
def contents(data_dir) -> dict[str, bytes]:
    return {
        file["file_path"]: file["file_bytes"]
        for file in read_records(data_dir, "snapshot_files")
    }


@pytest.fixture(scope="module")
def winners(data_dir, contents) -> dict[tuple, str]:
    """Map each (depot, snapshot_ts) to the path of its most recently modified valid file."""
    files_oldest_first = connect_duckdb(data_dir).sql(
        f"SELECT depot, snapshot_ts, file_path FROM ({load_statement('snapshot_catalog')}) JOIN snapshot_files "
        "USING (file_path) ORDER BY modified_at, file_path DESC"
    )
    return {
        tuple(key): path
        for *key, path in files_oldest_first.fetchall()
        if plain_csv.load(contents[path])[0] == "ok"
    }


def test_csv_scan(spark, data_dir, contents):
    parsed_files = {
        path: plain_csv.parse(content) for path, content in contents.items()
    }
    expected = [
        (path, record_no, column_no, file.encoding, column_name, cell)
        for path, file in parsed_files.items()
        for record_no, record in enumerate(file.records or [], 1)
        for column_no, column_name, cell in zip(itertools.count(1), file.header, record)
    ]
    assert_same_rows(files.csv_scan(spark, data_dir), expected)


def test_validation(spark, data_dir, contents):
    expected = []
    for path, content in contents.items():
        records = plain_csv.parse(content).records
        expected.append(
            (
                path,
                plain_csv.load(content)[0],
                None if records is None else len(records),
                len(content),
            )
        )
    assert len({status for _, status, _, _ in expected}) == 6
    assert_same_rows(files.snapshot_file_validation(spark, data_dir), expected)


def test_load(spark, data_dir, contents):
    expected = [
        (path, *row)
        for path, content in contents.items()
        for row in plain_csv.load(content)[1]
    ]
    assert_same_rows(files.snapshot_file_load(spark, data_dir), expected)


def test_stored_accuracy_audit(spark, data_dir, contents):
    expected = [
        (
            path,
            record_no,
            code,
            stored_accuracy,
            computed_accuracy,
            stored_accuracy - computed_accuracy,
        )
        for path, content in contents.items()
        for record_no, code, _, book_qty, warehouse_qty, waiting_qty, stored_accuracy in plain_csv.load(
            content
        )[
            1
        ]
        if stored_accuracy
        != (
            computed_accuracy := plain_csv.compute_accuracy(
                book_qty, warehouse_qty + waiting_qty
            )
        )
    ]
    assert_same_rows(files.stored_accuracy_audit(spark, data_dir), expected)


def test_dated_load(spark, data_dir, contents):
    expected = [
        (path.split("/")[0], *row)
        for path, content in contents.items()
        if path.split("/")[1:] == ["Stock_2026-01-09.csv"]
        for row in plain_csv.load(content, dated=True)[1]
    ]
    assert expected
    assert_same_rows(files.dated_snapshot_load(spark, data_dir), expected)


def test_cleanup(spark, data_dir, contents):
    expected = []
    for path, content in contents.items():
        file = plain_csv.parse(content, ("utf-8",))
        if path.endswith(".csv") and file.status == "ok":
            non_null_counts = [
                len(record) - record.count(None) for record in file.records
            ]
            output_path = "/processed_".join(path.rsplit("/", 1))
            expected.append(
                (
                    path,
                    output_path,
                    len(non_null_counts),
                    len(non_null_counts) - non_null_counts.count(0),
                    sum(non_null_counts),
                )
            )
    assert_same_rows(files.raw_file_cleanup_job(spark, data_dir), expected)


def test_backfill(spark, data_dir, contents, winners):
    expected = [
        (*key, record_no, path, *values)
        for key, path in winners.items()
        for record_no, *values in plain_csv.load(contents[path])[1]
    ]
    assert_same_rows(files.history_backfill_job(spark, data_dir), expected)


def test_depot_drift_history(spark, data_dir, contents, winners):
    rows_by_snapshot = {
        key: plain_csv.load(contents[path])[1] for key, path in winners.items()
    }
    expected = [
        (*current_key, previous_key[1], *row)
        for previous_key, current_key in itertools.pairwise(sorted(rows_by_snapshot))
        if previous_key[0] == current_key[0]
        for row in changes(
            rows_by_snapshot[current_key], rows_by_snapshot[previous_key]
        )
    ]
    assert expected
    assert_same_rows(files.depot_drift_history(spark, data_dir), expected)


def test_depot_report(spark, data_dir, contents):
    latest_by_depot = defaultdict(list)
    for depot, _, path, snapshot_ts, _ in sorted(
        connect_duckdb(data_dir).sql(load_statement("latest_snapshot_files")).fetchall()
    ):
        latest_by_depot[depot].append(
            (snapshot_ts.date(), *plain_csv.load(contents[path]))
        )
    expected = []
    for depot, snapshots in latest_by_depot.items():
        if [status for _, status, _ in snapshots] == ["ok", "ok"]:
            (report_date, _, current_rows), (_, _, previous_rows) = snapshots
            expected += [
                (depot, report_date, *row)
                for row in changes(current_rows, previous_rows)
            ]
    assert expected
    assert_same_rows(files.drift_report_job(spark, data_dir), expected)


def changes(current_rows: list[tuple], previous_rows: list[tuple]) -> list[tuple]:
    matched_codes = {row[1] for row in current_rows} & {
        row[1] for row in previous_rows
    } - {None}
    pairs = [
        (new, old)
        for new in current_rows
        for old in previous_rows
        if new[1] == old[1] and new[1] in matched_codes
    ]
    pairs += [
        (new, MISSING_COLUMN_DEFAULTS)
        for new in current_rows
        if new[1] not in matched_codes
    ]
    pairs += [
        (MISSING_COLUMN_DEFAULTS, old)
        for old in previous_rows
        if old[1] not in matched_codes
    ]
    return [
        (
            new[1] or old[1],
            new[2],
            old[6],
            new[6],
            new[6] - old[6],
            old[3],
            new[3],
            old[4],
            new[4],
            old[5],
            new[5],
        )
        for new, old in pairs
        if new[6] != old[6] and new[3] - old[3] != (new[4] + new[5]) - (old[4] + old[5])
    ]
