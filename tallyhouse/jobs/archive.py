"""Jobs for the depot CSV archives: validation, cleaning, single-day loads and history backfills."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    nullif,
    regexp_replace,
    row_number,
)

from tallyhouse.functions.csv_text import BYTE_ORDER_MARK
from tallyhouse.operators.csv_files import drop_empty_records, parse_csv
from tallyhouse.operators.file_catalog import (
    list_depots,
    catalog_files,
    depot,
    is_snapshot_name,
)
from tallyhouse.operators.snapshot_files import (
    DATED_FILES,
    summarize_file_statuses,
    inspect_snapshots,
    load_records,
)
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.sinks import stored_tables
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.sinks.named_files import publish_text

DATED_NAME = "Stock_{date}.csv"
PROCESSED_PREFIX = "processed_"


def quarantine_invalid_files(statuses: DataFrame, quarantine_dir: str) -> None:
    """Add files whose ``status`` is not ``ok`` to the quarantine table, and remove those that are now valid."""
    quarantine = stored_tables.quarantine(statuses.sparkSession, quarantine_dir)
    quarantine.replace(statuses.where("status != 'ok'"), entries=statuses)


def record_skipped_depots(depots: DataFrame, run_date: date, table_dir: str) -> None:
    """Record the depots with a skip ``reason``, and clear the other depots' records for ``run_date``."""
    depot_runs = depots.withColumn("run_date", lit(run_date))
    stored_tables.skipped_depots(depots.sparkSession, table_dir).replace(
        depot_runs.where("reason IS NOT NULL"), depot_runs
    )


def validate_files(files: DataFrame, quarantine_dir: str) -> DataFrame:
    """Validate each file as a snapshot, quarantine the invalid ones, and return the status per file."""
    statuses = materialize(
        summarize_file_statuses(inspect_snapshots(files)), "verdicts"
    )
    quarantine_invalid_files(statuses, quarantine_dir)
    return statuses.select("file_path", "status", "record_count", "byte_count")


def clean_raw_files(
    files: DataFrame, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write a copy of each UTF-8 CSV file without its all-empty records, and return row and cell counts per copy.

    If a file is no longer readable, its output from an earlier run is deleted.
    """
    parsed = parse_csv(
        files.where(col("file_path").endswith(".csv")), retry_cp949=False
    )
    file_name = regexp_replace("file_path", r"[^/]++\z", f"{PROCESSED_PREFIX}$0")
    cleaned = materialize(
        drop_empty_records(parsed).withColumn("file_name", file_name), "cleaned"
    )
    outputs = cleaned.where("status = 'ok'").withColumn(
        "text", concat(lit(BYTE_ORDER_MARK), "text")
    )
    run_concurrently(
        files.sparkSession,
        lambda: quarantine_invalid_files(cleaned, quarantine_dir),
        lambda: publish_text(
            outputs, output_dir, owned=cleaned.where("status != 'ok'")
        ),
    )
    return outputs.select(
        "file_path",
        col("file_name").alias("output_path"),
        "rows_in",
        "rows_out",
        "filled_cells",
    )


def load_dated_snapshots(
    files: DataFrame, day: date, skipped_dir: str, template: str = DATED_NAME
) -> DataFrame:
    """Load the file matching ``template`` from each depot's top-level directory, dropping the trailing totals row."""
    file_name = template.replace("{date}", day.isoformat())
    day_files = files.withColumn("depot", depot()).where(
        col("file_path") == concat("depot", lit(f"/{file_name}"))
    )
    inspected = materialize(inspect_snapshots(day_files, DATED_FILES), "files")
    reason = nullif(coalesce("status", lit("absent")), lit("ok"))
    depots = (
        list_depots(files)
        .join(summarize_file_statuses(inspected), "depot", "left")
        .select("depot", reason.alias("reason"))
    )
    record_skipped_depots(depots, day, skipped_dir)
    return load_records(inspected, "depot")


def store_dated_snapshots(
    files: DataFrame, day: date, output_dir: str, template: str = DATED_NAME
) -> None:
    """Write the day's snapshots to the ``<output_dir>/days`` table, overwriting any earlier load for that day."""
    spark = files.sparkSession
    snapshots = load_dated_snapshots(
        files, day, f"{output_dir}/skipped_depots", template
    ).withColumn("day", lit(day))
    table = stored_tables.dated_snapshots(spark, f"{output_dir}/days")
    table.replace(
        snapshots, entries=spark.range(1, numPartitions=1).select(lit(day).alias("day"))
    )


def ingest_files(
    files: DataFrame, quarantine_dir: str, load: Callable[[DataFrame], None]
) -> None:
    """Inspect and catalog the snapshot files in ``files`` once, quarantine the invalid ones, and call ``load``."""
    inspected = materialize(
        catalog_files(inspect_snapshots(files.where(is_snapshot_name()))), "files"
    )
    statuses = summarize_file_statuses(inspected)
    run_concurrently(
        files.sparkSession,
        lambda: quarantine_invalid_files(statuses, quarantine_dir),
        lambda: load(inspected),
    )


def backfill_history(
    files: DataFrame, history_dir: str, quarantine_dir: str
) -> DataFrame:
    """Load snapshot files into the depot history table and return the table.

    For each depot and snapshot timestamp, the most recently modified valid file is used, whether from this run or an
    earlier one. The load is therefore idempotent, and the archive can be loaded in any batches and in any order.
    """
    history = stored_tables.depot_snapshots(files.sparkSession, history_dir)
    ingest_files(
        files, quarantine_dir, lambda inspected: _load_latest_files(inspected, history)
    )
    return history.read().drop("snapshot_month")


def _load_latest_files(inspected: DataFrame, history: KeyedTable) -> None:
    existing_entries = history.entries()
    incoming_entries = (
        summarize_file_statuses(inspected)
        .where("status = 'ok'")
        .select(*existing_entries.columns)
    )
    latest_first = Window.partitionBy(*history.key).orderBy(
        desc("modified_at"), "file_path", "is_new"
    )
    upserts = materialize(
        existing_entries.withColumn("is_new", lit(False))
        .unionByName(incoming_entries.withColumn("is_new", lit(True)))
        .withColumn("place", row_number().over(latest_first))
        .where("place = 1 AND is_new"),
        "winners",
    )
    if not upserts.isEmpty():
        files_to_load = inspected.join(upserts, "file_path", "left_semi")
        history.replace(
            load_records(files_to_load, *history.key, "snapshot_month", "file_path"),
            entries=upserts,
        )
