import base64
import random
from collections import Counter

import pyarrow.parquet as pq

from tallyhouse.llm import queries
from tallyhouse.llm.quality import assess_quality, drop_low_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_prose,
    read_sample_rows,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_tuples

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a #*\n\na #*\n \n \na #*\r\n$%&|<>é!\na #*"),
    (2, generate_prose(10, 19)),
    (3, generate_prose(11, 20)),
    (4, f"{generate_prose(12, 15)} {generate_prose(13, 70)} {generate_prose(12, 15)}"),
    (5, f"{generate_prose(12, 15)} {generate_prose(13, 69)} {generate_prose(12, 15)}"),
    (6, "la " * 9),
    (7, "la " * 8),
]


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_base64_noise(n_words):
    """Generate synthetic text in which each word is Base64-encoded random bytes."""
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
    )


def test_metrics_match_brute_force(spark):
    assert_same_rows(
        collect_tuples(assess_quality(create_corpus_df(spark, ROWS)), *COLUMNS),
        [reference_quality_metrics(*row) for row in ROWS],
    )


def test_each_rule_rejects_with_expected_reason(spark):
    text_by_reason = {
        None: generate_prose(1, 3_000),
        "too_short": None,
        "repeated_words": generate_prose(2, 30) * 3,
        "repetitive": " ".join(
            f"Buy cheap {'discounted' * 5} watches now {number}"
            for number in range(200)
        ),
        "incompressible": generate_base64_noise(100),
        "outlying_chunks": f"{generate_prose(3, 1_500)} {generate_base64_noise(200)}",
        "padded": generate_prose(4, 300).replace(" ", " | "),
    }
    quality_df = assess_quality(
        create_corpus_df(spark, enumerate(text_by_reason.values()))
    )
    expected = [
        (doc_id, reason, reason is None) for doc_id, reason in enumerate(text_by_reason)
    ]
    assert_same_rows(collect_tuples(quality_df, "doc_id", "reason", "kept"), expected)


def test_prose_of_any_length_is_kept(spark):
    rows = [
        (n_words, generate_prose(n_words, n_words))
        for n_words in (20, 35, 70, 150, 300, 301, 1_000, 10_000, 100_000)
    ]
    assert assess_quality(create_corpus_df(spark, rows)).where("NOT kept").isEmpty()


def test_punctuation_and_formatting_are_not_flagged_as_padding(spark):
    sentences = [
        f"{generate_prose(seed, 4 + seed % 5)}, {generate_prose(seed + 100, 3 + seed % 7)}."
        for seed in range(40)
    ]
    cyrillic = " ".join(sentences).translate(
        str.maketrans("acdehiklmnorstuv", "ацдехиклмнорстув")
    )
    texts = [
        " ".join(sentences),
        "\r\n\r\n        ".join(sentences),
        "\n- ".join(sentences),
        cyrillic,
    ]
    assert collect_tuples(
        assess_quality(create_corpus_df(spark, enumerate(texts))), "reason"
    ) == [(None,)] * len(texts)


def test_symbol_only_text_is_flagged_as_padding(spark):
    symbol_text = generate_prose(1, 100).translate(
        str.maketrans("acdehiklmnorstuvé", "!#$%&*+-./:;<=>?@")
    )
    assert collect_tuples(
        assess_quality(create_corpus_df(spark, [(1, symbol_text)])),
        "reason",
        "relative_ratio",
    ) == [("padded", 0.0)]


def test_drop_low_quality_leaves_passing_rows_unchanged(spark):
    docs_df = create_corpus_df(spark, ROWS)
    assert_same_rows(
        drop_low_quality(docs_df),
        [
            row
            for row in collect_tuples(docs_df)
            if not reference_quality_metrics(*row[:2])[-1]
        ],
    )


def test_query_matches_brute_force_and_labels(spark, sample_dir):
    rows = collect_tuples(queries.quality_rules(spark, sample_dir), *COLUMNS, "kept")
    assert_same_rows(
        [row[:-1] for row in rows],
        [reference_quality_metrics(*row) for row in read_sample_rows(sample_dir)],
    )
    quality_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    assert all(
        is_kept != base_failed
        for doc_id, *_, base_failed, is_kept in rows
        if quality_labels.get(doc_id) == 1
    )
    low_quality_kept_flags = [
        is_kept for doc_id, *_, is_kept in rows if quality_labels.get(doc_id) == 0
    ]
    assert sum(low_quality_kept_flags) < 0.15 * len(low_quality_kept_flags)
