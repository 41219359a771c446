"""Tests for the depot CSV jobs, reading from a table and from a directory tree on disk. Malformed files are synthetic."""

import os
from datetime import date
from pathlib import Path

from tallyhouse.jobs import archive
from tallyhouse.jobs.depot_reports import report_depot_folders, run_depot_reports
from tallyhouse.operators.csv_files import explode_csv_cells
from tallyhouse.operators.snapshot_files import (
    summarize_file_statuses,
    inspect_snapshots,
    load_records,
)
from tallyhouse.queries.parameters import REPORT_SETTINGS
from tallyhouse.sinks import stored_tables
from tallyhouse.sources.file_tree import read_file_tree, read_snapshot_tree
from tallyhouse.sources.tables import read_table
from tests.support import plain_csv
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import (
    SINGLE_PART_FILENAME,
    make_csv_bytes,
    day,
    create_df,
    read_published_files,
    read_records,
    write_tree,
)

MALFORMED_CSV = make_csv_bytes('A,"cut off')


def create_files_df(spark, *rows: tuple):
    return create_df(spark, "snapshot_files", rows)


def read_quarantined_files(spark, quarantine_dir: Path) -> list[tuple]:
    return sorted(
        collect_tuples(
            stored_tables.quarantine(spark, str(quarantine_dir)).read(),
            "file_path",
            "status",
        )
    )


def test_file_tree_matches_snapshot_files_table(spark, messy_dir, tmp_path):
    contents = {
        file["file_path"]: file["file_bytes"]
        for file in read_records(messy_dir, "snapshot_files")
    }
    assert b"" in contents.values()
    root = write_tree(
        tmp_path / "all depots",
        contents | {"_staging-1/Stock.csv": b"x", "a/_replaced/Stock.csv": b""},
    )
    files_df = read_file_tree(spark, root)
    assert dict(collect_tuples(files_df, "file_path", "file_bytes")) == contents
    assert_same_rows(
        explode_csv_cells(files_df),
        explode_csv_cells(read_table(spark, messy_dir, "snapshot_files")),
    )


def test_multipart_snapshot_loads_atomically(spark, tmp_path):
    part_files = {
        "good/Stock.csv/part-1-of-2.csv": make_csv_bytes(
            "A,,1,1,0,100", ",no code,1,1,0,100"
        ),
        "good/Stock.csv/part-2-of-2.csv": make_csv_bytes(
            "C,,1,1,0,100", ",total,3,3,0,"
        ),
        "bad/Stock.csv/part-1-of-2.csv": make_csv_bytes("A,,1,1,0,100"),
        "bad/Stock.csv/part-2-of-2.csv": MALFORMED_CSV,
        "half/Stock.csv/part-2-of-2.csv": make_csv_bytes("C,,1,1,0,100"),
    }
    inspected_df = inspect_snapshots(
        read_snapshot_tree(spark, write_tree(tmp_path, part_files))
    )
    assert sorted(
        collect_tuples(
            summarize_file_statuses(inspected_df), "file_path", "status", "record_count"
        )
    ) == [
        ("bad/Stock.csv", "malformed", None),
        ("good/Stock.csv", "ok", 4),
        ("half/Stock.csv", "incomplete", 1),
    ]
    assert dict(collect_tuples(load_records(inspected_df), "record_no", "prod_cd")) == {
        1: "A",
        2: None,
        3: "C",
    }


def test_depot_reports_from_file_tree(spark, tmp_path):
    matching_csv = make_csv_bytes("A,똠방,4,4,0,100%", encoding="cp949")
    shortage_csv = make_csv_bytes("A,똠방,4,1,0,25%", ",합계,4,1,0,")
    contents = {
        "moved/2025-12/Stock_2025-12-31_0800.csv": matching_csv,
        "moved/2026-01/Stock2026-01-09.csv": shortage_csv,
        "empty/Stock_2026-01-08_0800.csv": make_csv_bytes(),
        "empty/Stock_2026-01-09_0800.csv": make_csv_bytes(),
        "failed/2026-01/Stock_2026-01-07_0800.csv": matching_csv,
        "failed/2026-01/Stock_2026-01-08_0800.csv": shortage_csv,
        "failed/2026-01/Stock_2026-01-09_0800.csv": b"",
        "new/2026-01/Stock_2026-01-09_0800.csv": shortage_csv,
        "new/Stock_2026-01-08_0800.csv": matching_csv,
    }
    root = write_tree(
        tmp_path / "in",
        contents | {"closed/2024-01/Stock_2024-01-09_0800.csv": matching_csv},
    )
    # Add a symlink cycle so that listing the old month's directory would recurse indefinitely.
    (tmp_path / "in/closed/2024-01/again").symlink_to(tmp_path / "in/closed")
    changes_df = report_depot_folders(
        spark, root, date(2026, 1, 10), str(tmp_path), REPORT_SETTINGS
    )
    assert collect_tuples(changes_df, "depot", "report_date", "prod_nm", "change") == [
        ("moved", date(2026, 1, 9), "똠방", -75.0)
    ]

    published_files = {
        name: content.decode()
        for name, content in read_published_files(tmp_path / "reports").items()
    }
    assert len(published_files) == 3
    assert "| 총 상품 수 | 0개 |" in published_files["empty/report_2026-01-09_0800.md"]
    assert (
        "**기준일:** 2026-01-09 (시간 미상)"
        in published_files["moved/report_2026-01-09_0000.md"]
    )
    report_csv = published_files[
        f"moved/report_2026-01-09_0000.csv/{SINGLE_PART_FILENAME}"
    ]
    assert report_csv.endswith("\nA,똠방,100.0,25.0,-75.0,4.0,4.0,4.0,1.0,0.0,0.0\n")
    skipped_df = stored_tables.skipped_depots(
        spark, f"{tmp_path}/skipped_depots"
    ).read()
    too_few_files_reasons = dict.fromkeys(["new", "closed"], "fewer_than_two_files")
    assert dict(collect_tuples(skipped_df, "depot", "reason")) == {
        "failed": "today_empty",
        **too_few_files_reasons,
    }


def test_null_join_keys_do_not_match_across_files_with_same_timestamp(spark, tmp_path):
    content = make_csv_bytes(*[",,2,1,0,50"] * 2_000, "A,,1,1,0,100")
    files_df = create_files_df(
        spark,
        *[
            (f"d/Stock_2026-01-09_0800{suffix}.csv", day(9), content)
            for suffix in ("", " (1)")
        ],
    )
    changes_df = run_depot_reports(
        files_df, date(2026, 1, 10), str(tmp_path), REPORT_SETTINGS
    )
    assert_same_rows(
        changes_df.groupBy("prod_cd", "change").count(),
        [(None, -50.0, 2_000), (None, 50.0, 2_000)],
    )


def test_undated_file_falls_back_to_modification_time(spark, tmp_path):
    root = write_tree(
        tmp_path / "in",
        {"창고 a+b 100%/Stock_backup.csv": make_csv_bytes("A,,1,1,0,100")},
    )
    # 2026-01-01 08:00:59 in the session time zone.
    os.utime(f"{root}/창고 a+b 100%/Stock_backup.csv", (0, 1_767_272_459))
    history_df = archive.backfill_history(
        read_snapshot_tree(spark, root), f"{tmp_path}/history", f"{tmp_path}/quarantine"
    )
    assert collect_tuples(history_df, "snapshot_ts") == [(day(1),)]


def test_only_newer_valid_file_overwrites_snapshot(spark, tmp_path):
    def backfill(*rows: tuple) -> list[str]:
        history_df = archive.backfill_history(
            create_files_df(spark, *rows),
            f"{tmp_path}/history",
            f"{tmp_path}/quarantine",
        )
        return sorted(code for (code,) in collect_tuples(history_df, "prod_cd"))

    original_file = (
        "d/Stock_2026-01-01.csv",
        day(1),
        make_csv_bytes("A,,1,1,0,100", "B,,1,1,0,100"),
    )
    next_day_file = "d/Stock_2026-01-02.csv", day(2), make_csv_bytes("X,,1,1,0,100")
    corrected_file = (
        "d/Stock_2026-01-01 fixed.csv",
        day(3),
        make_csv_bytes("C,,1,1,0,100"),
    )
    malformed_file = "d/Stock_2026-01-01 again.csv", day(4), MALFORMED_CSV
    assert backfill(original_file, next_day_file) == ["A", "B", "X"]
    assert backfill(corrected_file) == ["C", "X"]
    stored_files = read_published_files(tmp_path / "history")
    assert backfill(original_file, corrected_file, malformed_file) == ["C", "X"]
    assert read_published_files(tmp_path / "history") == stored_files
    assert read_quarantined_files(spark, tmp_path / "quarantine") == [
        (malformed_file[0], "malformed")
    ]


def test_corrected_file_is_removed_from_quarantine(spark, tmp_path):
    archive.validate_files(
        create_files_df(
            spark, ("a", day(1), MALFORMED_CSV), ("b", day(1), b"\xff\xfe")
        ),
        str(tmp_path),
    )
    archive.validate_files(
        create_files_df(spark, ("a", day(2), make_csv_bytes())), str(tmp_path)
    )
    assert read_quarantined_files(spark, tmp_path) == [("b", "undecodable")]


def test_dated_load_records_missing_and_rejected_depots(spark, tmp_path):
    files_df = create_files_df(
        spark,
        (
            "good/Count 2026-01-09.csv",
            day(9),
            make_csv_bytes("A,,1,1,0,100", "TOTAL,,1,1,0,unreadable"),
        ),
        (
            "legacy/Count 2026-01-09.csv",
            day(9),
            make_csv_bytes("A,1,1", header="prod_cd,cms_total_qty,wms_total_qty"),
        ),
        ("silent/Count 2026-01-08.csv", day(8), make_csv_bytes()),
    )
    loaded_df = archive.load_dated_snapshots(
        files_df, date(2026, 1, 9), str(tmp_path), "Count {date}.csv"
    )
    assert collect_tuples(loaded_df, "depot", "prod_cd") == [("good", "A")]
    skipped_df = stored_tables.skipped_depots(spark, str(tmp_path)).read()
    assert dict(collect_tuples(skipped_df, "depot", "reason")) == {
        "legacy": "missing_column",
        "silent": "absent",
    }


def test_cleaned_copies_contain_only_non_empty_records(spark, messy_dir, tmp_path):
    files_df = read_table(spark, messy_dir, "snapshot_files")
    cleaned_df = archive.clean_raw_files(files_df, f"{tmp_path}/out", f"{tmp_path}/bad")
    output_paths = dict(collect_tuples(cleaned_df, "file_path", "output_path"))
    parsed_inputs = {
        file["file_path"]: plain_csv.parse(file["file_bytes"], ("utf-8",))
        for file in read_records(messy_dir, "snapshot_files")
        if file["file_path"].endswith(".csv")
    }
    published_files = read_published_files(tmp_path / "out")
    assert sorted(published_files) == sorted(output_paths.values())
    for path, output_path in output_paths.items():
        parsed_output = plain_csv.parse(published_files[output_path])
        assert published_files[output_path].startswith(b"\xef\xbb\xbf")
        assert (parsed_output.header, parsed_output.records) == (
            parsed_inputs[path].header,
            list(filter(any, parsed_inputs[path].records)),
        )
    unreadable_files = [
        (path, file.status)
        for path, file in parsed_inputs.items()
        if file.status != "ok"
    ]
    assert read_quarantined_files(spark, tmp_path / "bad") == sorted(unreadable_files)


def test_cleaned_copy_is_deleted_when_source_becomes_unreadable(spark, tmp_path):
    for content, expected_paths in (
        (make_csv_bytes(), ["d/processed_a.csv", "d/processed_b.csv"]),
        (MALFORMED_CSV, ["d/processed_b.csv"]),
    ):
        files_df = create_files_df(
            spark, ("d/a.csv", day(1), content), ("d/b.csv", day(1), make_csv_bytes())
        )
        archive.clean_raw_files(files_df, f"{tmp_path}/out", f"{tmp_path}/bad")
        assert list(read_published_files(tmp_path / "out")) == expected_paths
