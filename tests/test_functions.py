"""Tests for column expressions: accuracy scores, number parsing and formatting, time labels and Markdown edge cases."""

import sys
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, transform

from tallyhouse.functions import times
from tallyhouse.functions.accuracy import accuracy, analysis_accuracy, export_accuracy
from tallyhouse.functions.chat import build_chat_digest
from tallyhouse.functions.csv_text import csv_record, split_fields, split_records
from tallyhouse.functions.markdown import (
    parse_rich_spans,
    split_blocks,
    parse_table_rows,
)
from tallyhouse.functions.text import (
    HORIZONTAL_WHITESPACE,
    LINE_BREAK_CHARS,
    render_template,
    parse_number,
)
from tests.support.compare import collect_tuples
from tests.support.plain_csv import compute_accuracy
from tests.support.tables import create_df


def evaluate(spark, *expressions):
    values = tuple(spark.range(1).select(*expressions).first())
    return values if len(values) > 1 else values[0]


def test_accuracy_matches_hand_computed_values(spark):
    cases = {
        (0, 0, 0): (100.0, 100.0),
        (None, None, None): (100.0, 100.0),
        (0, 5, -5): (100.0, 100.0),
        (0, 5, 0): (0.0, 0.0),
        (5, 0, 0): (0.0, 0.0),
        (-5, -5, 0): (0.0, 0.0),
        (50, 48, 2): (100.0, 100.0),
        (100, 80, 0): (80.0, 80.0),
        (80, 100, 0): (80.0, 80.0),
        (16, 1, 0): (6.2, 6.2),
        (2000, 1, 0): (0.1, 0.1),
        (10000, 9999, 0): (99.9, 99.9),
        (5, None, 5): (0.0, 100.0),
    }
    input_df = create_df(
        spark, "cms_qty double, wms_qty double, waiting_qty double", cases
    )
    assert {
        row[:3]: row[3:]
        for row in collect_tuples(
            input_df.select("*", export_accuracy(), analysis_accuracy())
        )
    } == cases


def test_accuracy_matches_python_rounding_and_is_symmetric(spark):
    pairs = [
        (low, high)
        for high in (*range(1, 200), 400, 2000, 4000, 20000)
        for low in range(1, high + 1)
    ]
    book_qty = col("book")
    physical_qty = col("physical")
    input_df = create_df(spark, "book double, physical double", pairs)
    scored_rows = collect_tuples(
        input_df.select(
            "*", accuracy(book_qty, physical_qty), accuracy(physical_qty, book_qty)
        )
    )
    assert [
        row for row in scored_rows if not compute_accuracy(*row[:2]) == row[2] == row[3]
    ] == []


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {
        "7": 7.0,
        "-2.50": -2.5,
        " +.5\u3000": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
        "1" + "0" * 120: 1e120,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "1,000",
            "5f",
            "nan",
            "inf",
            "0x10",
            "１",
            "1e999",
            "9" * 400,
            "1\n2",
        ]
    )
    input_df = create_df(
        spark, "text string", [(text,) for text in valid_cases | invalid_cases]
    )
    assert (
        dict(collect_tuples(input_df.select("text", parse_number(col("text")))))
        == valid_cases | invalid_cases
    )


def test_number_formatting_matches_python(spark):
    values = [0.0, 0.05, 0.25, 0.5, 1.5, 2.5, 2.675, -0.5, -0.04, 1234567.5, 1e15]
    formatted_col = render_template(
        "{value:0} {value:+0;-0} {value:+0.0;-0.0} {value:0.00}"
    )
    actual = dict(
        collect_tuples(
            create_df(spark, "value double", [(value,) for value in values]).select(
                "value", formatted_col
            )
        )
    )
    assert actual == {
        value: f"{value:.0f} {value:+.0f} {value:+.1f} {value:.2f}" for value in values
    }


def test_whitespace_constants_match_python_isspace():
    assert set(HORIZONTAL_WHITESPACE + LINE_BREAK_CHARS) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_time_functions_ignore_session_time_zone(spark):
    # 02:30 does not exist on this date in the session time zone (DST gap).
    timestamp = times.timestamp_ntz_lit(datetime(2026, 3, 8, 2, 30, 15))
    elapsed_hours = times.elapsed(
        times.timestamp_ntz_lit(datetime(2026, 3, 7, 2, 30)),
        timestamp,
        timedelta(hours=1),
    )
    labels = (
        times.minute_label(timestamp),
        times.minute_stamp(timestamp),
        times.exact_stamp(timestamp),
    )
    assert evaluate(spark, *labels) == (
        "2026-03-08 02:30",
        "2026-03-08_0230",
        "2026-03-08_023015",
    )
    assert evaluate(spark, times.week_start(timestamp), elapsed_hours) == (
        date(2026, 3, 2),
        24,
    )


def test_previous_month_key_crosses_year_boundary(spark):
    assert (
        evaluate(
            spark,
            times.previous_month_key(times.timestamp_ntz_lit(datetime(2026, 1, 31))),
        )
        == "2025-12"
    )


@pytest.mark.parametrize(
    "cells",
    [
        ["a,b", 'say "hi"', "two\r\nlines", " ", "", "back\\"],
        [""],
        ['"' * 200_000, "x"],
    ],
)
def test_csv_record_round_trip(spark, cells):
    text = concat(csv_record(lit(cells)), lit("\r\n"))
    assert evaluate(spark, transform(split_records(text), split_fields)) == [cells]


def test_parses_all_rich_span_types(spark):
    assert evaluate(spark, parse_rich_spans(lit("**[P1](u)** a [b](v) **c** **d"))) == [
        ("P1", "u", True),
        (" a ", None, False),
        ("b", "v", False),
        (" ", None, False),
        ("c", None, True),
        (" **d", None, False),
    ]


def test_large_markdown_table_is_not_truncated(spark):
    report = concat(
        lit("| a | b |\n|---|---|\n"),
        repeat(lit("| 1 | | 2 |\n"), 50_000),
        lit("| last |"),
    )
    rows, digest = evaluate(
        spark, parse_table_rows(split_blocks(report)[0]), build_chat_digest(report)
    )
    assert rows == [["a", "b"], *[["1", "2"]] * 50_000, ["last", ""]]
    assert digest.splitlines() == ["a | b", *["  1 |  | 2"] * 50_000, "  last"]


def test_chat_digest_ends_after_section_with_custom_marker(spark):
    report = lit("# Title\n## One (a.b)\n- **x**\n## Two\nrest")
    assert (
        evaluate(spark, build_chat_digest(report, marker="(a.b)"))
        == "*Title*\n\n\n*One (a.b)*\n  • *x*"
    )
