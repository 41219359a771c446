"""Tests for the Markdown report queries against a pure-Python reference implementation."""

import itertools
from collections import defaultdict

import pytest

from tallyhouse.queries import documents
from tallyhouse.queries.sql import load_statement
from tests.support import plain_markdown as plain
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.tables import read_records


@pytest.fixture(scope="module")
def docs(data_dir) -> list[dict]:
    return read_records(data_dir, "report_docs")


@pytest.fixture(scope="module")
def blocks(docs) -> dict[tuple[int, int], plain.Block]:
    return {
        (doc["doc_id"], block_no): block
        for doc in docs
        for block_no, block in enumerate(plain.blocks(doc["markdown"]))
    }


@pytest.fixture(scope="module")
def cells(blocks) -> list[tuple]:
    return [
        (*key, row_no, column_no, cell)
        for key, block in blocks.items()
        if block.kind == "table"
        for row_no, row in enumerate(block.grid, 1)
        for column_no, cell in enumerate(row, 1)
    ]


@pytest.fixture(scope="module")
def spans(blocks, cells) -> list[tuple]:
    texts = cells + [
        (*key, 0, 0, block.content) for key, block in blocks.items() if block.is_prose
    ]
    return [
        (*key, span_no, *span)
        for *key, text in texts
        for span_no, span in enumerate(plain.spans(text))
    ]


def test_blocks(spark, data_dir, blocks):
    expected = [
        (*key, block.kind, block.content, len(block.lines))
        for key, block in blocks.items()
    ]
    assert_same_rows(documents.markdown_blocks(spark, data_dir), expected)


def test_table_cells(spark, data_dir, cells):
    assert_same_rows(documents.markdown_table_cells(spark, data_dir), cells)


def test_table_text(spark, data_dir, blocks):
    expected = [
        (*key, "\n".join(block.lines))
        for key, block in blocks.items()
        if block.kind == "table"
    ]
    assert_same_rows(documents.markdown_table_text(spark, data_dir), expected)


def test_rich_text_spans(spark, data_dir, spans):
    assert_same_rows(documents.rich_text_spans(spark, data_dir), spans)


def test_bold_spans(spark, data_dir, blocks):
    expected = [
        (*key, span_no, *span)
        for key, block in blocks.items()
        if block.is_prose
        for span_no, span in enumerate(
            plain.split_bold_spans(block.content) or [(block.content, False)]
        )
    ]
    assert_same_rows(documents.bold_spans(spark, data_dir), expected)


def test_block_json(spark, data_dir, blocks):
    expected = [
        (*key, plain.compact(plain.page_block(block))) for key, block in blocks.items()
    ]
    assert_same_rows(documents.page_block_json(spark, data_dir), expected)


def test_chat_digest(spark, data_dir, docs):
    expected = [
        (doc["doc_id"], doc["markdown"] and plain.digest(doc["markdown"]))
        for doc in docs
    ]
    assert_same_rows(documents.chat_digest(spark, data_dir), expected)


def test_chat_alerts(spark, data_dir, docs):
    assert_same_rows(documents.chat_alert_job(spark, data_dir), plain.alerts(docs))


def test_page_requests(spark, data_dir, docs):
    def build_page_metadata(doc):
        return {
            "parent": {"page_id": "stock-reports"},
            "properties": {"title": build_title_property(doc)},
        }

    assert_same_rows(
        documents.page_publish_job(spark, data_dir),
        build_expected_requests(docs, build_page_metadata, plain.page_block),
    )


def test_database_page_requests(spark, data_dir, docs):
    def build_page_metadata(doc):
        date_property = (
            {"Date": {"date": {"start": str(doc["date_to"])}}} if doc["date_to"] else {}
        )
        return {
            "parent": {"database_id": "stock-report-db"},
            "properties": {"Name": build_title_property(doc)} | date_property,
        }

    assert_same_rows(
        documents.database_page_publish_job(spark, data_dir),
        build_expected_requests(docs, build_page_metadata, plain.database_block),
    )


def test_product_mentions(spark, data_dir, docs, spans):
    product_names = dict(
        connect_duckdb(data_dir)
        .sql(load_statement("product_dimension"))
        .aggregate("prod_cd, min(prod_nm)")
        .fetchall()
    )
    report_dates = {doc["doc_id"]: doc["date_to"] for doc in docs}
    mentions_by_product = defaultdict(list)
    for doc_id, _, row_no, _, _, _, url, _ in spans:
        if url and url.startswith("https://stock.example/item?code="):
            mentions_by_product[url.partition("=")[2]].append((doc_id, row_no > 0))
    expected = []
    for code, mentions in mentions_by_product.items():
        doc_ids, in_table = zip(*mentions, strict=True)
        mention_dates = [
            report_dates[doc_id] for doc_id in doc_ids if report_dates[doc_id]
        ]
        counts = len(mentions), sum(in_table), len(set(doc_ids))
        expected.append(
            (
                code,
                product_names.get(code),
                code in product_names,
                *counts,
                min(mention_dates or [None]),
                max(mention_dates or [None]),
            )
        )
    assert_same_rows(documents.reported_product_mentions(spark, data_dir), expected)


def build_title_property(doc: dict) -> dict:
    return {"title": [{"text": {"content": doc["doc_title"] or ""}}]}


def build_expected_requests(docs, build_page_metadata, render_block):
    for doc in docs:
        first_batch, *remaining_batches = list(
            itertools.batched(map(render_block, plain.blocks(doc["markdown"])), 100)
        ) or [()]
        yield doc["doc_id"], 0, "create", len(first_batch), plain.compact(
            build_page_metadata(doc) | {"children": first_batch}
        )
        for batch_no, batch in enumerate(remaining_batches, 1):
            yield doc["doc_id"], batch_no, "append", len(batch), plain.compact(
                {"children": batch}
            )
