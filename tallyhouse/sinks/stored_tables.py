"""Definitions of all tables persisted by the jobs: schema, overwrite key and partitioning."""

from pyspark.sql import SparkSession

from tallyhouse.sinks.keyed_table import KeyedTable

_QUANTITIES_SCHEMA = "cms_qty double, wms_qty double, waiting_qty double"
_SCORED_ROW_SCHEMA = (
    f"prod_cd string, prod_nm string, {_QUANTITIES_SCHEMA}, accuracy double"
)
_PAGE_REQUEST_SCHEMA = "batch_no int, action string, block_count int, payload string"
_CHAT_ALERT_SCHEMA = "receiver string, contents string, payload string"


def exported_snapshots(spark: SparkSession, path: str) -> KeyedTable:
    """Scored positions of all branches, keyed by run time. The manifest lists the complete snapshots."""
    return KeyedTable(
        spark,
        path,
        f"snapshot_month string, snapshot_ts timestamp_ntz, comp_cd string, branch_cd bigint, {_SCORED_ROW_SCHEMA}",
        key=["snapshot_ts"],
        partition_by=["snapshot_month", "snapshot_ts"],
        notes="branch_cd bigint",
    )


def delivered_snapshots(spark: SparkSession, path: str) -> KeyedTable:
    """Scored extracts, keyed by delivery. The manifest lists the snapshots affected by each complete delivery."""
    return KeyedTable(
        spark,
        path,
        f"snapshot_month string, branch_cd bigint, snapshot_ts timestamp_ntz, {_SCORED_ROW_SCHEMA}, delivery_id bigint",
        key=["delivery_id"],
        partition_by=["snapshot_month"],
        notes="branch_cd bigint, snapshot_ts timestamp_ntz",
    )


def delivered_gaps(spark: SparkSession, path: str) -> KeyedTable:
    """Stock gaps in incoming extracts, with the same manifest entries as ``delivered_snapshots``."""
    return KeyedTable(
        spark,
        path,
        "snapshot_month string, branch_cd bigint, snapshot_ts timestamp_ntz, prod_cd string, gap_qty double, "
        "delivery_id bigint",
        key=["delivery_id"],
        partition_by=["snapshot_month"],
        notes="branch_cd bigint, snapshot_ts timestamp_ntz",
    )


def depot_snapshots(spark: SparkSession, path: str) -> KeyedTable:
    """Depot snapshots. The manifest records each snapshot's source file."""
    return KeyedTable(
        spark,
        path,
        f"depot string, snapshot_ts timestamp_ntz, record_no bigint, file_path string, {_SCORED_ROW_SCHEMA}, "
        "snapshot_month string",
        key=["depot", "snapshot_ts"],
        partition_by=["snapshot_month"],
        notes="file_path string, modified_at timestamp_ntz",
    )


def dated_snapshots(spark: SparkSession, path: str) -> KeyedTable:
    """Depot snapshots loaded by date, keyed by day."""
    return KeyedTable(
        spark,
        path,
        f"day date, depot string, record_no bigint, {_SCORED_ROW_SCHEMA}",
        key=["day"],
    )


def ingested_files(spark: SparkSession, path: str) -> KeyedTable:
    """Records from every ingested file. The manifest lists all files, including rejected ones."""
    return KeyedTable(
        spark,
        path,
        f"file_path string, record_no bigint, {_SCORED_ROW_SCHEMA}, snapshot_month string",
        key=["file_path"],
        partition_by=["snapshot_month"],
        notes="depot string, snapshot_ts timestamp_ntz, status string",
    )


def active_stock(spark: SparkSession, path: str) -> KeyedTable:
    """Output of the fallback export, keyed by branch."""
    schema = f"branch_cd bigint, prod_cd string, prod_nm string, brand string, {_QUANTITIES_SCHEMA}, accuracy double"
    return KeyedTable(spark, path, schema, key=["branch_cd"])


def current_stock(spark: SparkSession, path: str) -> KeyedTable:
    """Latest stock quantities, keyed by branch. The manifest records the source snapshot."""
    schema = f"branch_cd bigint, prod_cd string, {_QUANTITIES_SCHEMA}"
    return KeyedTable(
        spark, path, schema, key=["branch_cd"], notes="snapshot_ts timestamp_ntz"
    )


def stock_versions(spark: SparkSession, path: str) -> KeyedTable:
    """SCD Type 2 stock history, keyed by branch and closing snapshot. Current versions have a null ``valid_to``."""
    schema = f"branch_cd bigint, prod_cd string, valid_from timestamp_ntz, valid_to timestamp_ntz, {_QUANTITIES_SCHEMA}"
    return KeyedTable(spark, path, schema, key=["branch_cd", "valid_to"])


def drift(spark: SparkSession, path: str) -> KeyedTable:
    """Products that changed between two snapshots, keyed by branch and the later snapshot."""
    return KeyedTable(
        spark,
        path,
        "branch_cd bigint, snapshot_ts timestamp_ntz, previous_ts timestamp_ntz, prod_cd string, prod_nm string, "
        "accuracy_yesterday double, accuracy_today double, change double, change_abs double, cms_qty_today double, "
        "cms_diff double, physical_today double, physical_diff double, snapshot_month string",
        key=["branch_cd", "snapshot_ts"],
        partition_by=["snapshot_month"],
    )


def restatements(spark: SparkSession, path: str) -> KeyedTable:
    """Corrections to reports generated before their data was final, keyed by branch and snapshot."""
    return KeyedTable(
        spark,
        path,
        "branch_cd bigint, snapshot_ts timestamp_ntz, prod_cd string, correction string, reported_change double, "
        "final_change double",
        key=["branch_cd", "snapshot_ts"],
    )


def mismatch_lists(spark: SparkSession, path: str) -> KeyedTable:
    """Mismatched products per snapshot, with each mismatch's start time. A branch's latest list is the current one."""
    return KeyedTable(
        spark,
        path,
        "branch_cd bigint, snapshot_ts timestamp_ntz, prod_cd string, gap_qty double, since_ts timestamp_ntz, "
        "snapshot_count bigint, snapshot_month string",
        key=["branch_cd", "snapshot_ts"],
        partition_by=["snapshot_month"],
    )


def weekly_accuracy(spark: SparkSession, path: str) -> KeyedTable:
    """Accuracy metrics, upserted by branch, week and brand."""
    return KeyedTable(
        spark,
        path,
        "branch_cd bigint, week_start date, brand_nm string, row_count bigint, mismatch_count bigint, "
        "mean_accuracy double, min_accuracy double",
        key=["branch_cd", "week_start", "brand_nm"],
    )


def excluded_stock(spark: SparkSession, path: str) -> KeyedTable:
    """Source rows excluded from all stock positions. Each audit overwrites the whole table."""
    return KeyedTable(
        spark,
        path,
        "table_name string, reason string, prod_cd string, qty double, whouse_cd string, trbl_yn int, "
        "site_cd string, loc_barcode string, branch_cd bigint",
        partition_by=["table_name"],
    )


def quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Rejected files. A file is removed from the table once a valid version is resubmitted."""
    return KeyedTable(
        spark,
        path,
        "file_path string, modified_at timestamp_ntz, status string",
        key=["file_path"],
    )


def skipped_depots(spark: SparkSession, path: str) -> KeyedTable:
    """Depots skipped by each run, with the reason."""
    return KeyedTable(
        spark,
        path,
        "run_date date, depot string, reason string",
        key=["run_date", "depot"],
    )


def page_outbox(spark: SparkSession, path: str) -> KeyedTable:
    """Page requests for submitted documents, to be sent in ``batch_no`` order."""
    return KeyedTable(
        spark,
        path,
        f"doc_id bigint, {_PAGE_REQUEST_SCHEMA}",
        key=["doc_id"],
        has_long_texts=True,
    )


def chat_outbox(spark: SparkSession, path: str) -> KeyedTable:
    """Chat alerts for submitted documents, at most one per document."""
    return KeyedTable(
        spark,
        path,
        f"doc_id bigint, {_CHAT_ALERT_SCHEMA}",
        key=["doc_id"],
        has_long_texts=True,
    )


def linked_chat_outbox(spark: SparkSession, path: str) -> KeyedTable:
    """``chat_outbox`` with the URL of the page that each alert links to."""
    schema = "doc_id bigint, receiver string, page_url string, contents string, payload string"
    return KeyedTable(spark, path, schema, key=["doc_id"], has_long_texts=True)


def retry_outbox(spark: SparkSession, path: str) -> KeyedTable:
    """Page requests to retry in ``batch_no`` order, targeting ``page_id`` if it is set."""
    return KeyedTable(
        spark,
        path,
        "doc_id bigint, batch_no int, reason string, action string, page_id string, failed_count bigint, "
        "payload string",
        key=["doc_id"],
        has_long_texts=True,
    )


def report_page_outbox(spark: SparkSession, path: str) -> KeyedTable:
    """``page_outbox`` for generated reports, with the report name as ``doc_id``."""
    return KeyedTable(
        spark,
        path,
        f"doc_id string, {_PAGE_REQUEST_SCHEMA}",
        key=["doc_id"],
        has_long_texts=True,
    )


def report_chat_outbox(spark: SparkSession, path: str) -> KeyedTable:
    """``chat_outbox`` for generated reports, with the report name as ``doc_id``."""
    return KeyedTable(
        spark,
        path,
        f"doc_id string, {_CHAT_ALERT_SCHEMA}",
        key=["doc_id"],
        has_long_texts=True,
    )


def distinct_alerts(spark: SparkSession, path: str) -> KeyedTable:
    """Chat alerts deduplicated by payload. ``alert_id`` is stable, so senders can use it as an idempotency key."""
    schema = "alert_id string, doc_id bigint, receiver string, payload string, copy_count bigint"
    return KeyedTable(spark, path, schema, key=["alert_id"], has_long_texts=True)
