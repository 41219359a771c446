"""Tests for publishing many files: per-file work runs in executor tasks and must be idempotent."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.folders import Folder
from tallyhouse.jobs.archive import clean_raw_files
from tallyhouse.jobs.depot_reports import run_depot_reports
from tallyhouse.queries.parameters import REPORT_SETTINGS, RUN_DATE
from tallyhouse.sinks.mounted_files import commit_staged_files
from tallyhouse.sinks.named_files import publish_text
from tests.support.tables import (
    SINGLE_PART_FILENAME,
    day,
    create_df,
    read_published_files,
)

DEPOTS = [f"depot {i}" for i in range(20)]


@pytest.fixture
def handled_by_session(monkeypatch) -> list[str]:
    """Record the paths that are listed or renamed on the driver."""
    paths = []
    original_names = Folder.names
    original_move = Folder.move
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: paths.append(folder.name) or original_names(folder),
    )
    monkeypatch.setattr(
        Folder,
        "move",
        lambda folder, moves: paths.extend(moves.values())
        or original_move(folder, moves),
    )
    return paths


def test_executors_publish_and_replace_cleaned_files(
    spark, tmp_path, handled_by_session
):
    for content in (b"a,b\n0,0\n", b"a,b\n,\n1,2\n"):
        files_df = create_df(
            spark,
            "snapshot_files",
            [(f"{depot}/x.csv", day(1), content) for depot in DEPOTS],
        )
        clean_raw_files(files_df, f"{tmp_path}/out", f"{tmp_path}/quarantine")
    cleaned = "a,b\n1,2\n".encode("utf-8-sig")
    assert read_published_files(tmp_path / "out") == {
        f"{depot}/processed_x.csv": cleaned for depot in DEPOTS
    }
    assert list(read_published_files(tmp_path / "out/_replaced").values()) == [
        "a,b\n0,0\n".encode("utf-8-sig")
    ] * len(DEPOTS)
    assert not [path for path in handled_by_session if path.startswith("depot")]


def test_executors_publish_depot_reports_and_remove_stale_files(
    spark, tmp_path, handled_by_session
):
    def publish_reports(*wms_quantities: int) -> set[str]:
        files = [
            (
                f"{depot}/Stock_2026-01-0{day_no}_0800.csv",
                day(day_no),
                b"prod_cd,cms_qty,wms_qty\nA,4,%d\n" % quantity,
            )
            for depot in DEPOTS
            for day_no, quantity in enumerate(wms_quantities, 1)
        ]
        run_depot_reports(
            create_df(spark, "snapshot_files", files),
            RUN_DATE,
            str(tmp_path),
            REPORT_SETTINGS,
        )
        return set(read_published_files(tmp_path / "reports"))

    with_drift = publish_reports(4, 2)
    without_drift = publish_reports(4, 4)
    assert sorted(
        name.split("/")[0] for name in without_drift if name.endswith(".md")
    ) == sorted(DEPOTS)
    assert sorted(
        name.split("/")[::2] for name in with_drift - without_drift
    ) == sorted([d, SINGLE_PART_FILENAME] for d in DEPOTS)
    assert not [path for path in handled_by_session if path.startswith("depot")]


def test_commit_resumes_partial_rename_and_fails_on_missing_file(spark, tmp_path):
    staging_dir = tmp_path / "_staging"
    staging_dir.mkdir()
    (staging_dir / "1-of-2").write_text("renamed")
    (staging_dir / "b").write_text("waiting")
    parts = {
        f"{staging_dir}/a": f"{staging_dir}/1-of-2",
        f"{staging_dir}/b": f"{staging_dir}/2-of-2",
    }
    staged_df = spark.createDataFrame(
        [("x/y", str(staging_dir), parts)],
        "name string, path string, parts map<string,string>",
    )
    for _ in range(2):
        commit_staged_files(staged_df, Folder(spark, str(tmp_path)))
        assert read_published_files(tmp_path) == {
            "x/y/1-of-2": b"renamed",
            "x/y/2-of-2": b"waiting",
        }
    with pytest.raises(Py4JJavaError, match="FileNotFoundError"):
        commit_staged_files(
            staged_df.replace("x/y", "lost"), Folder(spark, str(tmp_path))
        )


def test_mounted_and_remote_file_systems_produce_same_output(
    spark, tmp_path, monkeypatch
):
    def publish_twice(root: Path) -> tuple[dict[str, bytes], list[bytes]]:
        schema = "file_name string, text string"
        old_df = create_df(spark, schema, [("a/8:00 %.md", "old"), ("gone", "old")])
        publish_text(old_df, str(root))
        publish_text(
            create_df(
                spark, schema, [("a/8:00 %.md", "새\r\n"), ("b", None), ("c", "")]
            ),
            str(root),
            owned=old_df,
        )
        return read_published_files(root), list(
            read_published_files(root / "_replaced").values()
        )

    expected = {"a/8%3A00 %.md": "새\r\n".encode(), "b": b"\n", "c": b"\n"}, [
        b"old\n",
        b"old\n",
    ]
    assert publish_twice(tmp_path / "mounted") == expected
    monkeypatch.setattr(Folder, "is_mounted", False)
    assert publish_twice(tmp_path / "remote") == expected
