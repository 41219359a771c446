"""Tests for processing page service receipts. All URLs are placeholders."""

from collections import Counter, defaultdict

from tallyhouse.jobs import publishing
from tallyhouse.queries import documents
from tests.support import plain_markdown
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import day, create_df, read_records


def get_successful_create_receipts(receipts: list[dict]) -> dict[int, dict]:
    sorted_receipts = sorted(
        receipts, key=lambda receipt: (receipt["received_at"], receipt["receipt_id"])
    )
    return {
        receipt["doc_id"]: receipt
        for receipt in sorted_receipts
        if receipt["batch_no"] == 0 and receipt["succeeded"]
    }


def create_long_docs_df(spark, count: int):
    """Create reports that each take three requests to publish."""
    rows = [
        (doc_id, "title", None, None, 1, "team", "https://own.example", "x\n" * 250)
        for doc_id in range(count)
    ]
    return create_df(spark, "report_docs", rows)


def create_receipts_df(spark, *responses: tuple):
    rows = [
        (
            receipt_id,
            doc_id,
            batch_no,
            day(1),
            succeeded,
            page_id,
            page_id and f"https://pages.example/{page_id}",
        )
        for receipt_id, (doc_id, batch_no, succeeded, page_id) in enumerate(responses)
    ]
    return create_df(spark, "page_receipts", rows)


def test_alerts_link_to_the_latest_page(spark, data_dir):
    pages = get_successful_create_receipts(read_records(data_dir, "page_receipts"))
    urls = defaultdict(
        lambda: None,
        {doc_id: page["page_url"] or None for doc_id, page in pages.items()},
    )
    docs = [
        doc | {"page_url": urls[doc["doc_id"]]}
        for doc in read_records(data_dir, "report_docs")
    ]
    expected = [
        (doc_id, receiver, urls[doc_id], *texts)
        for doc_id, receiver, *texts in plain_markdown.alerts(docs)
    ]
    assert_same_rows(documents.alert_page_links(spark, data_dir), expected)


def test_retries_complete_every_page(spark, data_dir):
    receipts = read_records(data_dir, "page_receipts")
    requests_by_doc = defaultdict(list)
    pages = get_successful_create_receipts(receipts)
    accepted = {
        (row["doc_id"], row["batch_no"], row["page_id"])
        for row in receipts
        if row["succeeded"]
    }
    failure_counts = Counter(
        (row["doc_id"], row["batch_no"])
        for row in receipts
        if row["succeeded"] is False
    )
    for doc_id, batch_no, action, _, payload in sorted(
        collect_tuples(documents.page_publish_job(spark, data_dir))
    ):
        requests_by_doc[doc_id].append((batch_no, action, payload))

    expected = []
    for doc_id, doc_requests in requests_by_doc.items():
        page_id = pages.get(doc_id, {}).get("page_id")
        delivered = [doc_id in pages] + [
            bool(page_id) and (doc_id, batch, page_id) in accepted
            for batch, _, _ in doc_requests[1:]
        ]
        if not all(delivered):
            can_resume = page_id and delivered == sorted(delivered, reverse=True)
            reason = (
                "resume" if can_resume else "rebuild" if doc_id in pages else "missing"
            )
            start_batch, target_page_id = (
                (sum(delivered), page_id) if can_resume else (0, None)
            )
            for batch, action, payload in doc_requests[start_batch:]:
                expected.append(
                    (
                        doc_id,
                        batch,
                        reason,
                        action,
                        target_page_id,
                        failure_counts[doc_id, batch],
                        payload,
                    )
                )
    assert_same_rows(documents.page_retry_job(spark, data_dir), expected)


def test_new_receipts_remove_queued_retries(spark, tmp_path):
    def queue_retries(*responses: tuple) -> list[tuple]:
        outbox_df = publishing.queue_page_retries(
            create_long_docs_df(spark, 3),
            create_receipts_df(spark, *responses),
            "p",
            str(tmp_path),
        )
        return sorted(
            collect_tuples(
                outbox_df, "doc_id", "batch_no", "reason", "page_id", "failed_count"
            )
        )

    responses = [
        (0, 0, True, "a"),
        (0, 1, True, "a"),
        (0, 2, False, "a"),
        (1, 0, True, "b"),
        (1, 2, True, "b"),
    ]
    missing_page_retries = [(2, batch_no, "missing", None, 0) for batch_no in range(3)]
    rebuild_retries = [(1, batch_no, "rebuild", None, 0) for batch_no in range(3)]
    assert queue_retries(*responses) == [
        (0, 2, "resume", "a", 1),
        *rebuild_retries,
        *missing_page_retries,
    ]
    assert (
        queue_retries(*responses, (0, 2, True, "a"), (1, 1, True, "b"))
        == missing_page_retries
    )


def test_new_receipts_replace_queued_alert(spark, tmp_path):
    def queue_and_collect_urls(*responses: tuple, enabled: bool = True) -> list[tuple]:
        receipts_df = create_receipts_df(spark, *responses)
        return collect_tuples(
            publishing.queue_linked_alerts(
                create_long_docs_df(spark, 1), receipts_df, str(tmp_path), enabled
            ),
            "page_url",
        )

    assert queue_and_collect_urls(enabled=False) == []
    assert queue_and_collect_urls((0, 0, False, "a")) == [(None,)]
    assert queue_and_collect_urls((0, 0, False, "a"), (0, 0, True, "b")) == [
        ("https://pages.example/b",)
    ]
