"""Tests for the table and file sinks, covering reruns, failures and task retries."""

import posixpath

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tallyhouse.operators.snapshot_files import inspect_snapshots, load_records
from tallyhouse.sinks import keyed_table
from tallyhouse.sinks.csv_files import SNAPSHOT_HEADERS, publish_csv, read_published_csv
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.sinks.named_files import publish_text
from tallyhouse.sources.file_tree import read_snapshot_tree
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.messy import CODES, NAMES
from tests.support.tables import KOREAN_HEADER, create_df, read_published_files

ROW_SCHEMA = "owner string, value bigint"
TEXT_SCHEMA = "file_name string, place bigint, text string"
SNAPSHOT_SCHEMA = "prod_cd string, prod_nm string, cms_qty double, wms_qty double, waiting_qty double, accuracy double"
JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    seeded_table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, key=["owner"])
    seeded_table.replace(
        create_df(spark, ROW_SCHEMA, [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    )
    return seeded_table


def test_unwritten_table_is_empty(spark, tmp_path):
    unwritten_table = KeyedTable(spark, f"{tmp_path}/none", ROW_SCHEMA, key=["owner"])
    assert not unwritten_table.exists()
    assert unwritten_table.read().isEmpty()
    assert unwritten_table.entries().isEmpty()


def test_replace_overwrites_or_clears_only_given_keys(spark, table):
    previous_df = table.read()
    table.replace(
        create_df(spark, ROW_SCHEMA, [(None, 4)]),
        entries=create_df(spark, "owner string", [(None,), ("b",)]),
    )
    assert_same_rows(table.read(), [("a", 1), ("a", 1), (None, 4)])
    assert_same_rows(previous_df, [("a", 1), ("a", 1), ("b", 2), (None, 3)])


def test_read_prunes_runs_without_requested_keys(spark, table):
    table.replace(create_df(spark, ROW_SCHEMA, [("a", 4)]))
    assert_same_rows(
        table.read(wanted=create_df(spark, "owner string", [("a",)])), [("a", 4)]
    )
    assert_same_rows(
        table.read(wanted=create_df(spark, "owner string", [(None,)])),
        [("b", 2), (None, 3)],
    )


def test_failed_write_leaves_table_unchanged_and_allows_retry(spark, table):
    updates_df = create_df(spark, ROW_SCHEMA, [("a", 5)])
    with pytest.raises(JOB_EXCEPTIONS):
        table.replace(
            updates_df.withColumn("value", raise_error("lost")), entries=updates_df
        )
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    table.replace(updates_df)
    assert_same_rows(table.read(), [("a", 5), ("b", 2), (None, 3)])


def test_table_persists_metadata_and_rejects_mismatched_key(spark, table):
    assert KeyedTable.open(spark, table.path).entries().columns == ["owner"]
    with pytest.raises(ValueError, match="another key"):
        KeyedTable(spark, table.path, ROW_SCHEMA, key=["value"]).replace(table.read())


def test_compaction_preserves_data_in_single_run(spark, table):
    table.replace(
        create_df(spark, ROW_SCHEMA, []),
        entries=create_df(spark, "owner string", [("b",)]),
    )
    table.compact()
    assert_same_rows(table.read(), [("a", 1), ("a", 1), (None, 3)])
    assert_same_rows(table.entries(), [("a",), ("b",), (None,)])
    assert all(
        "/run=3/" in path
        for path in table.read().inputFiles() + table.entries().inputFiles()
    )


def test_entry_compaction_limits_directories_read_after_many_writes(
    spark, table, monkeypatch
):
    # A merge factor of 2 reaches as many compaction levels in 8 runs as the default does in 512.
    monkeypatch.setattr(keyed_table, "_FOLD", 2)
    for value in range(2, 11):
        table.replace(
            spark.sql(f"SELECT 'owner {value % 3}' AS owner, {value} AS value")
        )
    assert len({posixpath.dirname(path) for path in table.entries().inputFiles()}) == 2
    assert_same_rows(
        table.read().where("value > 2"),
        [(None, 3), ("owner 2", 8), ("owner 0", 9), ("owner 1", 10)],
    )
    assert_same_rows(
        table.read(wanted=create_df(spark, "owner string", [("owner 2",)])),
        [("owner 2", 8)],
    )


def test_large_text_is_published_as_single_file(spark, tmp_path):
    text_df = spark.range(40).selectExpr(
        "id", "'r.md' AS file_name", r"repeat('x', 1048575) || '\n' AS text"
    )
    publish_text(text_df, str(tmp_path), ["id"])
    assert {
        name: len(content) for name, content in read_published_files(tmp_path).items()
    } == {"r.md": 40 << 20}


def test_rows_are_concatenated_in_order_per_file(spark, tmp_path, small_partitions):
    rows = [
        (name, position, f"{position},")
        for position in reversed(range(50))
        for name in ("a b/100%.md", "한글.md")
    ]
    publish_text(
        create_df(spark, TEXT_SCHEMA, rows), f"{tmp_path}/out put", order=["place"]
    )
    expected = "".join(f"{position},\n" for position in range(50)).encode()
    assert read_published_files(tmp_path / "out put") == {
        "a b/100%.md": expected,
        "한글.md": expected,
    }


def test_rerun_replaces_or_removes_only_owned_files(spark, tmp_path):
    publish_text(
        create_df(spark, TEXT_SCHEMA, [(name, 0, "old") for name in "abc"]),
        str(tmp_path),
    )
    owned_files_df = create_df(spark, "file_name string", [("a",), ("b",)])
    publish_text(
        create_df(spark, TEXT_SCHEMA, [("a", 0, "new")]),
        str(tmp_path),
        owned=owned_files_df,
    )
    assert read_published_files(tmp_path) == {"a": b"new\n", "c": b"old\n"}
    assert list(read_published_files(tmp_path / "_replaced").values()) == [
        b"old\n",
        b"old\n",
    ]


def test_failed_run_publishes_no_files(spark, tmp_path):
    text_df = spark.range(40, numPartitions=4).selectExpr(
        "string(id) AS file_name", "if(id = 39, raise_error('lost'), 'text') AS text"
    )
    with pytest.raises(JOB_EXCEPTIONS):
        publish_text(text_df, str(tmp_path))
    assert read_published_files(tmp_path) == {}


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    numbers_df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    publish_text(
        numbers_df.selectExpr("id", "'all' AS file_name", "string(id) AS text"),
        f"{tmp_path}/files",
        ["id"],
    )
    assert read_published_files(tmp_path / "files")["all"].split() == [
        b"%d" % number for number in range(100_000)
    ]
    table = KeyedTable(spark, f"{tmp_path}/table", "id bigint")
    table.replace(numbers_df)
    assert tuple(table.read().selectExpr("count(*)", "count(DISTINCT id)").first()) == (
        100_000,
        100_000,
    )


def test_file_names_are_escaped_to_prevent_path_traversal(spark, tmp_path):
    publish_text(
        create_df(spark, TEXT_SCHEMA, [("../up", 0, "1"), ("/8:00", 0, "2")]),
        f"{tmp_path}/inner",
    )
    assert read_published_files(tmp_path) == {
        "inner/%/8%3A00": b"2\n",
        "inner/%../up": b"1\n",
    }


@pytest.mark.parametrize("tasks", [1, 3])
def test_csv_is_published_as_part_files_and_round_trips(spark, tmp_path, tasks):
    codes = [code for code in CODES if code not in ("", "NA")]
    rows = [
        (code, name, 0.1 + 0.2, None, -1e21, 99.9) for code, name in zip(codes, NAMES)
    ]
    snapshot_df = create_df(spark, SNAPSHOT_SCHEMA, rows).withColumn(
        "file_name", lit("[a].csv")
    )
    publish_csv(snapshot_df.repartition(tasks), str(tmp_path), SNAPSHOT_HEADERS)
    part_files = read_published_files(tmp_path)
    assert list(part_files) == [
        f"[a].csv/part-{i + 1:06}-of-{tasks:06}.csv" for i in range(tasks)
    ]
    assert all(
        content.startswith(f"{KOREAN_HEADER}\n".encode("utf-8-sig"))
        for content in part_files.values()
    )
    expected = [
        ("[a].csv", code, name or None, *metrics) for code, name, *metrics in rows
    ]
    assert_same_rows(
        read_published_csv(spark, str(tmp_path), SNAPSHOT_HEADERS, "[a].csv"), expected
    )
    loaded_df = load_records(
        inspect_snapshots(read_snapshot_tree(spark, str(tmp_path)))
    )
    assert {name for (name,) in collect_tuples(loaded_df, "prod_nm")} == set(NAMES) - {
        "",
        "NA",
    }
