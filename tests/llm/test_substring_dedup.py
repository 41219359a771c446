from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.statements import SUBSTRING_DEDUP_SQL
from tallyhouse.llm.substring_dedup import CountMinSettings, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_prose,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples

PASSAGE = generate_prose(100, 40)
ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (
            doc_id,
            f"{generate_prose(doc_id, doc_id % 7)} {PASSAGE}\n{generate_prose(-doc_id, doc_id % 5)}",
        )
        for doc_id in range(200, 260)
    ],
    (1, f"{generate_prose(101, 35)} between {generate_prose(101, 35)}"),
    (2, generate_prose(102, 34) + " left"),
    (3, generate_prose(102, 34) + " right"),
    (4, PASSAGE.upper()),
    (5, "la " * 36),
    (6, "lo " * 35),
]


def reference_substring_dedup(rows, width):
    words_by_doc = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(
        rows, words_by_doc, ngrams_by_doc, strict=True
    ):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield doc_id, len(words), len(removed_positions), sorted(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize(
    ("width", "sketch", "block_bytes"),
    [
        (35, CountMinSettings(), 1 << 20),
        (35, CountMinSettings(1, 0.01), 2_000),
        (2, CountMinSettings(), 5_000),
    ],
    ids=["default", "saturated sketch and many blocks", "short windows"],
)
def test_substring_dedup_matches_brute_force(spark, width, sketch, block_bytes):
    deduplicated_rows = collect_tuples(
        remove_repeated_passages(
            create_corpus_df(spark, ROWS), width, sketch, block_bytes
        )
    )
    actual = [
        (
            *id_and_counts,
            [
                pos
                for span in removed_spans
                for pos in range(span["start"], span["end"])
            ],
            split_words(text),
        )
        for *id_and_counts, removed_spans, text in deduplicated_rows
    ]
    assert_same_rows(actual, reference_substring_dedup(ROWS, width))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " Head:\n\ta b c\n\nTail  end\n"),
        (2, "a b c"),
        (3, "a  b\n"),
        (4, "c"),
    ]
    deduplicated_df = remove_repeated_passages(create_corpus_df(spark, rows), width=3)
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        [(1, " Head:\n\tTail  end\n"), (2, ""), *rows[2:]],
    )


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    hashes = np.random.default_rng(1).integers(-(2**31), 2**31, 100_000, np.int32)
    estimates = CountMinSettings().estimates(
        np.concatenate([hashes, hashes[:1_000]]), np.ones(101_000, np.int8)
    )
    assert (estimates[:1_000] >= 2).all()
    assert (estimates[1_000:100_000] >= 2).mean() < 0.02


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir), SUBSTRING_DEDUP_SQL, sample_dir
    )
