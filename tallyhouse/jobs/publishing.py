"""Queue page requests and chat alerts in outbox tables. Each service's own client handles delivery."""

from pyspark.sql import DataFrame

from tallyhouse.operators.notices import (
    batch_blocks,
    build_chat_alerts,
    build_database_page_requests,
    build_page_requests,
)
from tallyhouse.operators.receipts import (
    REQUEST_KEY,
    get_latest_pages,
    find_outstanding_requests,
    with_page_urls,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.sinks import stored_tables


def queue_pages(docs: DataFrame, parent_page_id: str, outbox_dir: str) -> DataFrame:
    """Queue each document as a child page, replacing its previous requests, and return the outbox."""
    return _queue_requests(docs, build_page_requests(docs, parent_page_id), outbox_dir)


def queue_database_pages(
    docs: DataFrame, database_id: str, outbox_dir: str
) -> DataFrame:
    """Queue each document as a database page, replacing its previous requests, and return the outbox."""
    return _queue_requests(
        docs, build_database_page_requests(docs, database_id), outbox_dir
    )


def queue_chat_alerts(
    docs: DataFrame, outbox_dir: str, enabled: bool = True
) -> DataFrame:
    """Queue an alert for each document that requires one, replacing its previous alert, and return the outbox."""
    outbox = stored_tables.chat_outbox(docs.sparkSession, outbox_dir)
    if enabled:
        outbox.replace(build_chat_alerts(docs), entries=docs)
    return outbox.read()


def queue_linked_alerts(
    docs: DataFrame, receipts: DataFrame, outbox_dir: str, enabled: bool = True
) -> DataFrame:
    """Like ``queue_chat_alerts``, but with page links from ``receipts``. Alerts without a page have no link."""
    outbox = stored_tables.linked_chat_outbox(docs.sparkSession, outbox_dir)
    if enabled:
        outbox.replace(
            build_chat_alerts(with_page_urls(docs, get_latest_pages(receipts))),
            entries=docs,
        )
    return outbox.read()


def queue_page_retries(
    docs: DataFrame, receipts: DataFrame, parent_page_id: str, outbox_dir: str
) -> DataFrame:
    """Requeue the outstanding requests for each document's page, remove obsolete retries, and return the outbox.

    Only documents with outstanding requests are rendered.
    """
    outstanding = materialize(
        find_outstanding_requests(batch_blocks(docs), receipts), "outstanding"
    )
    requests = build_page_requests(
        docs.join(outstanding, "doc_id", "left_semi"), parent_page_id
    )
    outbox = stored_tables.retry_outbox(docs.sparkSession, outbox_dir)
    outbox.replace(requests.join(outstanding, REQUEST_KEY), entries=docs)
    return outbox.read()


def _queue_requests(docs: DataFrame, requests: DataFrame, outbox_dir: str) -> DataFrame:
    outbox = stored_tables.page_outbox(docs.sparkSession, outbox_dir)
    outbox.replace(requests, entries=docs)
    return outbox.read()
