"""Streaming ingestion of CSV snapshots submitted by depots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.folders import escape_glob
from tallyhouse.functions.accuracy import analysis_physical_qty
from tallyhouse.jobs.archive import ingest_files
from tallyhouse.operators.file_catalog import is_snapshot_name
from tallyhouse.operators.snapshot_files import summarize_file_statuses, load_records
from tallyhouse.sinks import stored_tables
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.sources.file_tree import (
    find_empty_snapshot_files,
    read_snapshot_tree,
    stream_snapshot_tree,
)
from tallyhouse.streaming.deliveries import start_foreach_batch


def get_records_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of records loaded by ``start_file_ingest``."""
    return stored_tables.ingested_files(spark, f"{state_dir}/records")


def start_file_ingest(
    files: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Load each valid file into the records table once, and list the rest in ``<state_dir>/quarantine``.

    ``files`` is a stream of whole files with the ``snapshot_files`` schema.
    """
    if "part_no" in files.columns:
        raise ValueError(
            "The parts of a file may arrive apart; use start_folder_ingest for a folder tree."
        )
    return start_foreach_batch(
        files,
        lambda batch_df, _: _ingest_files(batch_df, state_dir),
        state_dir,
        interval,
    )


def start_folder_ingest(
    spark: SparkSession, root: str, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest files that land in a directory tree, in the same way as ``start_file_ingest``.

    The stream is only used to discover new files. They are then read in batch mode with all parts that have arrived
    so far, so it does not matter how the parts are split across micro-batches.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        session = batch_df.sparkSession
        processed = (
            get_records_table(session, state_dir)
            .entries()
            .where("status != 'incomplete'")
        )
        empty = find_empty_snapshot_files(session, root).join(
            processed, "file_path", "left_anti"
        )
        pending = (
            batch_df.union(empty.select("file_path"))
            .where(is_snapshot_name())
            .distinct()
            .toLocalIterator()
        )
        if paths := [escape_glob(row.file_path) for row in pending]:
            _ingest_files(read_snapshot_tree(session, root, within=paths), state_dir)

    return start_foreach_batch(
        stream_snapshot_tree(spark, root).select("file_path"),
        process_batch,
        state_dir,
        interval,
    )


def get_ingest_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return every file seen so far with its status and the totals of its stored rows."""
    records = get_records_table(spark, state_dir)
    totals = (
        records.read()
        .groupBy("file_path")
        .agg(
            count("*").alias("row_count"),
            F.sum("cms_qty").alias("cms_qty"),
            F.sum(analysis_physical_qty()).alias("physical_qty"),
            avg("accuracy").alias("mean_accuracy"),
        )
    )
    return records.entries().join(totals, "file_path", "left").fillna(0, ["row_count"])


def _ingest_files(files: DataFrame, state_dir: str) -> None:
    def write_records(inspected: DataFrame) -> None:
        records = load_records(inspected, "file_path", "snapshot_month")
        get_records_table(files.sparkSession, state_dir).replace(
            records, entries=summarize_file_statuses(inspected)
        )

    ingest_files(files, f"{state_dir}/quarantine", write_records)
