import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, read_sample_rows
from tests.support.compare import assert_same_rows, collect_tuples

TRAINING_ROWS = [
    (1, "the weather is fine and the children play in the garden", "en"),
    (2, "she thinks that this is the other thing", "en"),
    (3, "das Wetter ist schön und die Kinder spielen im Garten", "de"),
    (4, "날씨가 좋아서 아이들이 정원에서 놉니다", "ko"),
    (5, "zzz qqq", None),
    (6, None, "xx"),
]


def reference_code_length(text, training_texts, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    counts = defaultdict(Counter)
    for training_text in training_texts:
        data = b"\n" * order + training_text.encode()
        for i in range(order, len(data)):
            for length in range(order + 1):
                counts[data[i - length : i]][data[i]] += 1
    bits, data = 0.0, b"\n" * order + text.encode()
    for i in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            byte_counts = counts[data[i - length : i]]
            if byte_counts:
                total = sum(
                    n for byte, n in byte_counts.items() if byte not in excluded
                ) + len(byte_counts)
                bits += math.log2(total / byte_counts.get(data[i], len(byte_counts)))
            if data[i] in byte_counts:
                break
            excluded.update(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_corpus_df(spark, TRAINING_ROWS, "lang"), order=3)


def test_code_lengths_match_reference(model):
    texts = [
        "the thin children",
        "",
        "x",
        "schöne Gärten\x00",
        "아이들이 think",
        TRAINING_ROWS[0][1],
    ]
    assert list(model.trees) == ["de", "en", "ko"]
    for lang, bits in zip(
        model.trees, model.code_lengths(pa.array(texts)), strict=True
    ):
        training_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        assert bits == pytest.approx(
            [reference_code_length(text, training_texts, 3) for text in texts]
        )


def test_long_text_is_scored_without_truncation(model):
    short, longer, longest = model.code_lengths(
        pa.array(["the garden " * n for n in (1, 2, 500_001)])
    ).T
    assert longest == pytest.approx(short + 500_000 * (longer - short))


def test_pruned_model_respects_max_nodes_and_stays_normalized(spark, model):
    pruned = train_language_model(
        create_corpus_df(spark, TRAINING_ROWS, "lang"), order=3, max_nodes=150
    )
    assert (
        sum(map(len, pruned.trees.values()))
        <= 150
        < sum(map(len, model.trees.values()))
    )
    for tree in (*pruned.trees.values(), *model.trees.values()):
        for context in (b" th", b"zzz", b"en "):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_predictions(spark, model):
    rows = [
        (1, "the other garden"),
        (2, "die schönen Kinder"),
        (3, "아이들"),
        (4, "12 + 3 😀"),
        (5, None),
        (6, ""),
    ]
    result = collect_tuples(
        identify_languages(create_corpus_df(spark, [*rows, *EDGE_CASE_ROWS]), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(result) == len(rows) + len(EDGE_CASE_ROWS)
    assert all(
        score == 0 if lang == "und" else 1 / 3 <= score <= 1
        for _, lang, score in result
    )
    predictions = [(doc_id, lang) for doc_id, lang, _ in result if doc_id in range(7)]
    assert_same_rows(predictions, enumerate(["en", "de", "ko", "und", "und", "und"], 1))


def test_ties_are_broken_alphabetically(spark):
    docs = create_corpus_df(spark, [(1, "same", "nl"), (2, "same", "af")], "lang")
    assert (
        collect_tuples(
            identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
        )
        == [("af", 0.5)] * 2
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = create_corpus_df(spark, [(1, "text", None)], "lang")
    assert collect_tuples(identify_languages(docs, train_language_model(docs))) == [
        (1, "und", 0.0, None)
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {doc_id: lang for doc_id, _, lang in read_sample_rows(sample_dir, "lang")}
    rows = collect_tuples(
        queries.language_id(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, zlib.crc32(str(key).encode()) % 5 == 0) for key in labels],
    )
    assert (
        np.mean([lang == labels[doc_id] for doc_id, held_out, lang in rows if held_out])
        >= 0.97
    )
