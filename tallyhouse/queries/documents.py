"""Queries that parse Markdown reports and prepare them for the page and chat services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.analytics.mentions import summarize_product_mentions
from tallyhouse.functions import chat
from tallyhouse.jobs import publishing
from tallyhouse.operators import documents
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.plans.wide_rows import ensure_min_parallelism
from tallyhouse.queries import positions
from tallyhouse.queries.parameters import CHANNELS, PAGE_DATABASE_ID
from tallyhouse.sources.tables import read_table, read_tables

_BLOCK_KEY = ["doc_id", "block_no"]
_CELL_KEY = [*_BLOCK_KEY, "row_no", "column_no"]


def markdown_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report into ordered blocks: headings, dividers, tables, list items and paragraphs."""
    return documents.parse_markdown_blocks(_read_docs(spark, data_dir)).select(
        *_BLOCK_KEY, "block_type", "content", "line_count"
    )


def markdown_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of each report table, normalized to the same number of columns per row."""
    return documents.extract_table_cells(_read_docs(spark, data_dir)).select(
        *_CELL_KEY, "cell"
    )


def markdown_table_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report table as plain text, including the separator row."""
    return documents.extract_table_texts(_read_docs(spark, data_dir)).select(
        *_BLOCK_KEY, col("source").alias("table_text")
    )


def rich_text_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split report text into plain, bold and link spans."""
    return documents.extract_rich_text_spans(_read_docs(spark, data_dir)).select(
        *_CELL_KEY, "span_no", "content", "url", "bold"
    )


def bold_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split report paragraphs and list items into plain and bold spans, for pages that do not support links."""
    return documents.extract_bold_spans(_read_docs(spark, data_dir)).select(
        *_BLOCK_KEY, "span_no", "content", "bold"
    )


def page_block_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each block to the JSON format expected by the page service."""
    return documents.render_block_json(_read_docs(spark, data_dir)).select(
        *_BLOCK_KEY, "block_json"
    )


def chat_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each report after its direction section and reformat it for chat."""
    return ensure_min_parallelism(_read_docs(spark, data_dir)).select(
        "doc_id", chat.build_chat_digest(col("markdown")).alias("digest")
    )


def page_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the requests that create each report's page under the parent page."""
    return publishing.queue_pages(
        _read_docs(spark, data_dir),
        CHANNELS.parent_page_id,
        new_scratch_path(spark, "page-outbox"),
    )


def database_page_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the requests that create each report's dated page in the page database."""
    return publishing.queue_database_pages(
        _read_docs(spark, data_dir),
        PAGE_DATABASE_ID,
        new_scratch_path(spark, "page-outbox"),
    )


def chat_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a chat alert for every report that has changed products."""
    return publishing.queue_chat_alerts(
        _read_docs(spark, data_dir),
        new_scratch_path(spark, "chat-outbox"),
        CHANNELS.chat,
    )


def alert_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue chat alerts with links to the pages created by the page service."""
    docs, receipts = read_tables(spark, data_dir, "report_docs", "page_receipts")
    return publishing.queue_linked_alerts(
        docs, receipts, new_scratch_path(spark, "chat-outbox"), CHANNELS.chat
    )


def page_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue the outstanding requests for missing and partially written pages."""
    docs, receipts = read_tables(spark, data_dir, "report_docs", "page_receipts")
    return publishing.queue_page_retries(
        docs, receipts, CHANNELS.parent_page_id, new_scratch_path(spark, "retry-outbox")
    )


def reported_product_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products linked from reports, with their current names."""
    return summarize_product_mentions(
        _read_docs(spark, data_dir), positions.product_dimension(spark, data_dir)
    )


def _read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_docs")
