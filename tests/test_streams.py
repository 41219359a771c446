"""Tests that streaming results match batch results despite late data and replayed micro-batches."""

from collections import Counter
from pathlib import Path

import pytest

from tallyhouse.operators.file_catalog import is_snapshot_name
from tallyhouse.queries.sql import load_statement, prepend_dependencies
from tallyhouse.sinks import stored_tables
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import alerts, files, snapshots
from tallyhouse.streaming.deliveries import read_inbox
from tests.support import plain_csv, plain_markdown
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.tables import (
    make_csv_bytes,
    day,
    read_records,
    make_stock_row,
    write_table,
    write_tree,
)


def deliver(
    spark,
    start_stream,
    base_dir: Path,
    table_name: str,
    *batches: list[tuple],
    crash_after: int | None = None,
) -> str:
    """Run the stream once per batch and return its state directory. Delete the checkpoint commit for batch `crash_after` to force a replay."""
    state_dir = base_dir / "state"
    for batch_id, rows in enumerate(batches):
        write_table(base_dir / "inbox" / f"{batch_id}.parquet", table_name, rows)
        start_stream(
            read_inbox(spark, f"{base_dir}/inbox", table_name), str(state_dir)
        ).awaitTermination()
        if batch_id == crash_after:
            for commit_file in (state_dir / "checkpoint/commits").glob(f"*{batch_id}*"):
                commit_file.unlink()
    return str(state_dir)


def run_interleaved_batches(
    spark, start_stream, base_dir: Path, data_dir: str, table_name: str
) -> str:
    rows = [tuple(record.values()) for record in read_records(data_dir, table_name)]
    return deliver(
        spark, start_stream, base_dir, table_name, rows[::2], rows[1::2], crash_after=0
    )


@pytest.fixture
def replay_history(spark, messy_dir, tmp_path):
    """Return a function that streams the history in three chronological batches, delaying some branch 0 rows until the last."""
    batches = [], [], []
    for i, record in enumerate(read_records(messy_dir, "stock_history")):
        on_time_batch_id = (record["snapshot_ts"] > day(-15)) + (
            record["snapshot_ts"] > day(3)
        )
        batches[
            2 if record["branch_cd"] == 0 and i % 9 == 0 else on_time_batch_id
        ].append(tuple(record.values()))
    return lambda start_stream: deliver(
        spark, start_stream, tmp_path, "stock_history", *batches, crash_after=1
    )


def test_history_stream_matches_batch(spark, messy_dir, replay_history):
    actual_df = snapshots.get_history_table(
        spark, replay_history(snapshots.start_history)
    ).read()
    columns = actual_df.drop("snapshot_month", "delivery_id").columns
    sql = prepend_dependencies(
        f"-- uses: scored_history\nSELECT {', '.join(columns)} FROM scored_history"
    )
    assert_matches_sql(actual_df.select(*columns), sql, messy_dir)


def test_drift_stream_matches_batch(spark, messy_dir, replay_history):
    actual_df = snapshots.get_drift_table(
        spark, replay_history(snapshots.start_drift)
    ).read()
    assert_matches_sql(
        actual_df.drop("snapshot_month"), load_statement("drift_history"), messy_dir
    )


def test_open_mismatches_stream_matches_batch(spark, messy_dir, replay_history):
    actual_df = snapshots.open_mismatches(
        spark, replay_history(snapshots.start_open_mismatches)
    )
    assert_matches_sql(actual_df, load_statement("open_mismatches"), messy_dir)


def test_weekly_accuracy_stream_matches_batch(spark, messy_dir, replay_history):
    actual_df = snapshots.get_weekly_accuracy_table(
        spark, replay_history(snapshots.start_weekly_accuracy)
    ).read()
    assert_matches_sql(actual_df, load_statement("weekly_accuracy"), messy_dir)


def test_late_row_clears_drift_only_for_adjacent_snapshot_pairs(spark, tmp_path):
    on_time_rows = [
        make_stock_row(day_number, "A", 1, 1) for day_number in range(1, 6)
    ] + [make_stock_row(day_number, "B", 2, 1) for day_number in (1, 3, 4)]
    state_dir = deliver(
        spark,
        snapshots.start_drift,
        tmp_path,
        "stock_history",
        on_time_rows,
        [make_stock_row(2, "B", 2, 1)],
    )
    assert collect_tuples(
        snapshots.get_drift_table(spark, state_dir).read(), "snapshot_ts", "change"
    ) == [(day(5), 50.0)]
    assert sorted(
        collect_tuples(
            spark.read.parquet(f"{state_dir}/drift/entries/run=2"), "snapshot_ts"
        )
    ) == [(day(2),), (day(3),)]


def test_late_rows_split_or_extend_episodes_without_recomputing_earlier_snapshots(
    spark, tmp_path
):
    on_time_rows = [
        make_stock_row(day_number, "broken", 9, day_number)
        for day_number in (1, 2, 4, 5)
    ]
    on_time_rows += [
        make_stock_row(day_number, "lengthened", 9, day_number)
        for day_number in (1, 2, 5)
    ]
    late_rows = [
        make_stock_row(3, "lengthened", 9, 3),
        make_stock_row(4, "lengthened", 9, 4),
    ]
    state_dir = deliver(
        spark,
        snapshots.start_open_mismatches,
        tmp_path,
        "stock_history",
        on_time_rows,
        late_rows,
    )
    expected = [(0, "broken", -4.0, day(4), 2), (0, "lengthened", -4.0, day(1), 5)]
    assert_same_rows(snapshots.open_mismatches(spark, state_dir), expected)
    recomputed_df = spark.read.parquet(f"{state_dir}/mismatches/entries/run=2")
    assert_same_rows(recomputed_df, [(0, day(day_number)) for day_number in (3, 4, 5)])


def test_snapshot_with_matching_quantities_clears_open_mismatches(spark, tmp_path):
    batches = [make_stock_row(1, "A", 5, 1)], [make_stock_row(2, "A", 5, 5)]
    state_dir = deliver(
        spark, snapshots.start_open_mismatches, tmp_path, "stock_history", *batches
    )
    assert snapshots.open_mismatches(spark, state_dir).isEmpty()


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = read_inbox(spark, f"{tmp_path}/inbox", "stock_history", max_files=1)
    query = snapshots.start_history(
        stream_df, f"{tmp_path}/state", interval="200 milliseconds"
    )
    try:
        for day_number in (1, 2):
            write_table(
                tmp_path / "upload",
                "stock_history",
                [make_stock_row(day_number, "A", 1, 1)],
            )
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{day_number}.parquet")
            # Wait twice: the first call may return after an inbox listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                snapshots.get_history_table(spark, f"{tmp_path}/state").read().count()
                == day_number
            )
    finally:
        query.stop()


def test_chat_alerts_are_deduplicated_by_payload_hash(spark, messy_dir, tmp_path):
    state_dir = run_interleaved_batches(
        spark, alerts.start_chat_alerts, tmp_path, messy_dir, "report_docs"
    )
    reference_alerts = list(
        plain_markdown.alerts(read_records(messy_dir, "report_docs"))
    )
    payload_counts = Counter(payload for *_, payload in reference_alerts)
    first_by_payload = {
        payload: (doc_id, receiver)
        for doc_id, receiver, _, payload in sorted(reference_alerts, reverse=True)
    }
    assert max(payload_counts.values()) > 1
    expected = [
        (*first_by_payload[payload], payload, count)
        for payload, count in payload_counts.items()
    ]
    assert_same_rows(
        alerts.alert_table(spark, state_dir).read().drop("alert_id"), expected
    )
    state_df = (
        spark.read.format("statestore")
        .load(f"{state_dir}/checkpoint")
        .select("key.*", "value.*")
    )
    assert [dtype for _, dtype in state_df.dtypes] == ["string", "bigint", "bigint"]
    assert {len(row[0]) for row in state_df.collect()} == {64}


def test_file_ingest_matches_reference_and_quarantines_invalid_files(
    spark, messy_dir, tmp_path
):
    state_dir = run_interleaved_batches(
        spark, files.start_file_ingest, tmp_path, messy_dir, "snapshot_files"
    )
    snapshot_files = collect_tuples(
        read_table(spark, messy_dir, "snapshot_files").where(is_snapshot_name()),
        "file_path",
        "file_bytes",
    )
    expected = [
        (path, *plain_csv.compute_file_totals(content))
        for path, content in snapshot_files
    ]
    assert_same_rows(
        files.get_ingest_summary(spark, state_dir).drop("depot", "snapshot_ts"),
        expected,
    )
    quarantined_df = (
        stored_tables.quarantine(spark, f"{state_dir}/quarantine")
        .read()
        .select("file_path", "status")
    )
    assert_same_rows(quarantined_df, [row[:2] for row in expected if row[1] != "ok"])


def test_folder_ingest_loads_each_file_once(spark, tmp_path):
    for day_number in (1, 2):
        input_dir = write_tree(
            tmp_path / "in",
            {
                f"d/2026-01/Stock_2026-01-0{day_number}.csv": make_csv_bytes(
                    f"A,,{day_number},0,0,0"
                )
            },
        )
        files.start_folder_ingest(
            spark, input_dir, f"{tmp_path}/state"
        ).awaitTermination()
    summary_df = files.get_ingest_summary(spark, f"{tmp_path}/state")
    assert sorted(collect_tuples(summary_df, "depot", "row_count", "cms_qty")) == [
        ("d", 1, 1.0),
        ("d", 1, 2.0),
    ]


def ingest_folder(spark, base_dir: Path, *batches: dict[str, bytes]) -> list[tuple]:
    for batch in batches:
        files.start_folder_ingest(
            spark, write_tree(base_dir / "in", batch), f"{base_dir}/state"
        ).awaitTermination()
    return sorted(
        collect_tuples(
            files.get_ingest_summary(spark, f"{base_dir}/state"),
            "file_path",
            "status",
            "row_count",
        )
    )


@pytest.mark.parametrize("cut", [[(1, 2)], [(1,), (2,)], [(2,), (1,)]])
def test_multipart_ingest_is_independent_of_batching_and_arrival_order(
    spark, tmp_path, cut
):
    batches = [
        {
            f"d/Stock.csv/part-{i}-of-2.csv": make_csv_bytes(f"P{i},,1,1,0,100")
            for i in part_numbers
        }
        for part_numbers in cut
    ]
    assert ingest_folder(spark, tmp_path, *batches) == [("d/Stock.csv", "ok", 2)]
    assert (
        stored_tables.quarantine(spark, f"{tmp_path}/state/quarantine").read().isEmpty()
    )


def test_zero_byte_file_is_quarantined(spark, tmp_path):
    assert ingest_folder(spark, tmp_path, {"d/Stock[1].csv": b""}) == [
        ("d/Stock[1].csv", "empty", 0)
    ]
    quarantined_df = stored_tables.quarantine(
        spark, f"{tmp_path}/state/quarantine"
    ).read()
    assert collect_tuples(quarantined_df, "file_path", "status") == [
        ("d/Stock[1].csv", "empty")
    ]
