"""Fuzz tests comparing the Markdown and CSV regexes with pure-Python references on random, markup-heavy text."""

import time
from random import Random

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.chat import build_chat_digest
from tallyhouse.functions.markdown import parse_rich_spans
from tallyhouse.operators.csv_files import explode_csv_cells, parse_csv
from tallyhouse.operators.documents import render_block_json
from tests.support import plain_csv, plain_markdown
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_df

SPAN_FRAGMENTS = ["*", "**", "**", "[", "[", "]", "(", ")", ")", "](", "](", "a", " "]
LINE_FRAGMENTS = [*"||-#1a \u3000\n\n\r", "|---", "- ", "# ", ". ", "**", "변동 방향"]
CSV_FRAGMENTS = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", " ", "a", "\\"]


def generate_random_texts(fragments: list[str]) -> list[str]:
    rng = Random(4)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(5_000)]


def test_blocks_cells_and_spans(spark):
    docs = list(
        enumerate(
            generate_random_texts(SPAN_FRAGMENTS)
            + generate_random_texts(LINE_FRAGMENTS)
        )
    )
    expected = [
        (doc_id, block_no, plain_markdown.compact(plain_markdown.page_block(block)))
        for doc_id, text in docs
        for block_no, block in enumerate(plain_markdown.blocks(text))
    ]
    assert_same_rows(
        render_block_json(
            create_df(spark, "doc_id bigint, markdown string", docs)
        ).drop("source"),
        expected,
    )


def collect_spans(spark, lines: list[str]) -> list[tuple]:
    spans_df = create_df(spark, "line string", [(line,) for line in lines]).select(
        "line", parse_rich_spans(col("line"))
    )
    return [
        (line, [tuple(span.values()) for span in spans])
        for line, spans in collect_tuples(spans_df.toDF("line", "spans"))
    ]


def test_spans_of_long_lines(spark):
    short_texts = generate_random_texts(SPAN_FRAGMENTS)
    lines = [text + "." * 500 for text in short_texts[:1_500]] + [
        "".join(short_texts[i : i + 60]) for i in range(0, 5_000, 20)
    ]
    assert dict(collect_spans(spark, lines)) == {
        line: plain_markdown.spans(line) for line in lines
    }


@pytest.mark.parametrize(
    ("piece", "end", "span_count"),
    [
        ("[", "**b**", 2),
        ("[a](", "", 1),
        ("[", "]x](u)", 1),
        ("**[a**", "](u)", 200_001),
    ],
)
def test_unmatched_brackets_parse_in_linear_time(spark, piece, end, span_count):
    start_time = time.perf_counter()
    [(_, spans)] = collect_spans(spark, [piece * 200_000 + end])
    assert len(spans) == span_count
    assert time.perf_counter() - start_time < 30


def test_digests(spark):
    texts = generate_random_texts(LINE_FRAGMENTS)
    digests_df = create_df(
        spark, "text string", [(text,) for text in texts]
    ).withColumn("digest", build_chat_digest(col("text")))
    assert_same_rows(
        digests_df, [(text, plain_markdown.digest(text)) for text in texts]
    )


def test_csv_records_and_fields(spark):
    contents = {
        text: f"x,y,z\n{text}".encode() for text in generate_random_texts(CSV_FRAGMENTS)
    }
    files_df = create_df(spark, "file_path string, file_bytes binary", contents.items())
    parsed = {text: plain_csv.parse(content) for text, content in contents.items()}
    expected_statuses = [(text, file.status) for text, file in parsed.items()]
    expected_cells = [
        (text, record_no, column_no, cell)
        for text, file in parsed.items()
        for record_no, record in enumerate(file.records or [], 1)
        for column_no, cell in enumerate(record, 1)
    ]
    assert_same_rows(
        parse_csv(files_df).select("file_path", "status"), expected_statuses
    )
    assert_same_rows(
        explode_csv_cells(files_df).drop("encoding", "column_name"), expected_cells
    )
