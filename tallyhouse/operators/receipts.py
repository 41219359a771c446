"""Derive the delivery status of report pages from the page service's receipts.

Receipts may be duplicated, out of order or missing. A report stuck in a retry loop can have a very large number of
them, so they are always aggregated before being joined to reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

REQUEST_KEY = ["doc_id", "batch_no"]


def get_latest_pages(receipts: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``page_url`` of each document's latest page. Values the service omitted are null."""
    creation_receipt = struct("received_at", "receipt_id", "page_id", "page_url")
    latest_pages = (
        receipts.where("batch_no = 0 AND succeeded")
        .groupBy("doc_id")
        .agg(F.max(creation_receipt).alias("page"))
    )
    return latest_pages.selectExpr(
        "doc_id",
        "nullif(page.page_id, '') AS page_id",
        "nullif(page.page_url, '') AS page_url",
    )


def with_page_urls(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace each document's ``page_url`` with the one in ``pages``, or null if there is none."""
    return docs.drop("page_url").join(
        pages.selectExpr("doc_id", "nullif(page_url, '') AS page_url"), "doc_id", "left"
    )


def find_outstanding_requests(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the requests, keyed by ``doc_id`` and ``batch_no``, that are still needed to complete every page.

    ``reason`` is ``missing`` if no page was created, and ``resume`` if the rest can be appended to ``page_id``. It is
    ``rebuild`` if the page has no id or a gap in its batches, since pages are append-only. ``failed_count`` is the
    number of failed attempts for the request so far.
    """
    pages = get_latest_pages(receipts).select(
        "doc_id", "page_id", lit(True).alias("is_created")
    )
    receipt_summary = receipts.groupBy(*REQUEST_KEY, "page_id").agg(
        bool_or("succeeded").alias("is_accepted"),
        count_if(~col("succeeded")).alias("failed_count"),
    )
    outcomes = (
        receipt_summary.join(pages, ["doc_id", "page_id"], "left")
        .groupBy(*REQUEST_KEY)
        .agg(
            expr("bool_or(is_accepted AND is_created) AS is_on_page"),
            F.sum("failed_count").alias("failed_count"),
        )
    )

    doc_window = Window.partitionBy("doc_id")
    batch_no = col("batch_no")
    is_delivered = expr("if(batch_no = 0, is_created, is_on_page) <=> true")
    progress_columns = {
        "first_lacking": F.min(when(~is_delivered, batch_no)).over(doc_window),
        "last_delivered": F.max(when(is_delivered, batch_no)).over(doc_window),
    }
    reason = (
        when(isnull("is_created"), "missing")
        .when(expr("page_id IS NULL OR last_delivered > first_lacking"), "rebuild")
        .otherwise("resume")
    )
    return (
        requests.select(*REQUEST_KEY)
        .join(outcomes, REQUEST_KEY, "left")
        .join(pages, "doc_id", "left")
        .withColumns(progress_columns)
        .withColumn("reason", reason)
        .where(
            "first_lacking IS NOT NULL AND (reason != 'resume' OR batch_no >= first_lacking)"
        )
        .selectExpr(
            *REQUEST_KEY,
            "reason",
            "if(reason = 'resume', page_id, NULL) AS page_id",
            "failed_count"
        )
        .fillna(0, "failed_count")
    )
