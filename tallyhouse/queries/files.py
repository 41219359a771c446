"""Queries on the depots' CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.analytics.audits import find_inconsistent_accuracy
from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.jobs import archive
from tallyhouse.jobs.depot_reports import replay_depot_drift, run_depot_reports
from tallyhouse.operators.csv_files import explode_csv_cells
from tallyhouse.operators.file_catalog import catalog_files, get_latest_files
from tallyhouse.operators.snapshot_files import inspect_snapshots, load_records
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.queries.parameters import (
    CHANNELS,
    FIRST_BACKFILL_TIME,
    PREVIOUS_DATE,
    REPORT_SETTINGS,
    RUN_DATE,
)
from tallyhouse.sources.tables import read_table


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all snapshot files with the timestamp and label parsed from their names."""
    return catalog_files(_files(spark, data_dir)).drop("modified_at", "file_bytes")


def latest_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depot's two latest snapshot files."""
    return get_latest_files(_files(spark, data_dir), RUN_DATE)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of each readable CSV file, decoded as UTF-8 or CP949."""
    return explode_csv_cells(_files(spark, data_dir))


def snapshot_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation result and any rejection reason. Rejected files are quarantined."""
    return archive.validate_files(
        _files(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def snapshot_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all valid files into a common schema."""
    return load_records(inspect_snapshots(_files(spark, data_dir)), "file_path")


def stored_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose stored accuracy is inconsistent with their quantities."""
    return find_inconsistent_accuracy(snapshot_file_load(spark, data_dir))


def dated_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each depot's snapshot for the day before the run date, matched by file name."""
    return archive.load_dated_snapshots(
        _files(spark, data_dir),
        PREVIOUS_DATE,
        new_scratch_path(spark, "skipped-depots"),
    )


def raw_file_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the CSV files with completely empty records removed."""
    output_dir = new_scratch_path(spark, "cleanup")
    return archive.clean_raw_files(
        _files(spark, data_dir), f"{output_dir}/processed", f"{output_dir}/quarantine"
    )


def history_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the depot history table from the full archive in two runs. Later corrections replace earlier files."""
    files = _files(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    target_dirs = f"{output_dir}/history", f"{output_dir}/quarantine"
    is_first_batch = col("modified_at") < timestamp_ntz_lit(FIRST_BACKFILL_TIME)
    archive.backfill_history(files.where(is_first_batch), *target_dirs)
    return archive.backfill_history(files.where(~is_first_batch), *target_dirs)


def drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each depot's two latest files, write the reports and queue the notifications."""
    output_dir = new_scratch_path(spark, "depot-reports")
    return run_depot_reports(
        _files(spark, data_dir), RUN_DATE, output_dir, REPORT_SETTINGS, CHANNELS
    )


def depot_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full archive and return the products that changed between each depot's consecutive snapshots."""
    output_dir = new_scratch_path(spark, "backfill")
    archive.backfill_history(
        _files(spark, data_dir), f"{output_dir}/history", f"{output_dir}/quarantine"
    )
    return replay_depot_drift(spark, f"{output_dir}/history")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_files")
