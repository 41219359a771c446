"""Quality filters based on simple counts and on length-dependent compression ratio bands for prose.

Text with a ratio below the band is repetitive, and text above it is noise or encoded data. The check runs on the whole
document and on fixed-size chunks, which catches junk that the surrounding good text would mask.

The bands must be wide enough for every language, so text padded with symbols can still fall within them. Each text is
therefore also compared with a copy stripped of punctuation: normal punctuation makes prose slightly harder to compress,
whereas padding makes it much easier.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    Batches,
    byte_lookup_table,
    count_per_segment,
    map_batches,
    split_by_offsets,
)
from tallyhouse.llm.corpus import select_id_and_text, unwrap, wrap
from tallyhouse.llm.words import Words, merge_overlapping_windows, hash_ngrams

# (text length in bytes, min ratio, max ratio) for prose, where the ratio is compressed over uncompressed size.
# Short texts give the compressor little to learn from, so their band is higher and wider.
PROSE_BANDS = (
    (16, 0.40, 10.0),
    (64, 0.40, 1.30),
    (128, 0.35, 1.15),
    (256, 0.28, 1.05),
    (512, 0.23, 0.92),
    (1_024, 0.20, 0.78),
    (2_048, 0.18, 0.73),
    (4_096, 0.16, 0.69),
    (16_384, 0.14, 0.65),
    (65_536, 0.12, 0.63),
)

# (text length in bytes, min compression ratio relative to the same text without punctuation) for prose.
# Short texts get a lower limit because a single underlined heading can skew their ratio.
PADDING_LIMITS = ((128, 0.75), (256, 0.85), (512, 0.92), (1_024, 0.95))

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_PUNCTUATION = string.punctuation.encode()

_REPORT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, ratio double, outlying_share double, relative_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Length-based limits are interpolated between table rows and clamped outside the table."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2_048
    max_outlying_share: float = 0.25
    padding_limits: tuple[tuple[int, float], ...] = PADDING_LIMITS


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row of quality metrics per document, with a ``kept`` flag.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in n-grams repeated within the
    text. ``base_failed`` flags too few words, as in a null or empty text, or too many repeated ones. ``ratio`` is
    compressed over uncompressed size, or 0 for an empty text; ``outlying_share`` is the fraction of bytes in chunks
    outside their band. ``relative_ratio`` is the compression ratio divided by the ratio without ASCII punctuation,
    both with whitespace collapsed, or 0 if the stripped text is empty. ``reason`` names the first rule that the
    document fails. Values equal to a threshold pass.
    """

    def assess_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_compute_metrics(batch["text"], rules)}
            )

    return map_batches(select_id_and_text(docs), assess_batches, _REPORT_SCHEMA)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged and without a shuffle."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(_compute_metrics(batch["text"], rules)["kept"])

    df = wrap(docs)
    return unwrap(map_batches(df, filter_batches, df.schema), docs)


def _compute_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    words = Words(texts)
    raw = [text.tobytes() for text in split_by_offsets(words.data, words.text_bounds)]
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)
    sizes = np.diff(words.text_bounds)
    ratio = _compression_ratios(raw, rules.level)
    outlier_fraction = _outlier_fractions(raw, sizes, rules)
    relative_ratio = _relative_compression_ratios(raw, rules.level)
    min_ratio, max_ratio = _interpolate_limits(sizes, rules.bands)
    [min_relative_ratio] = _interpolate_limits(sizes, rules.padding_limits)
    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "outlying_chunks": outlier_fraction > rules.max_outlying_share,
        "padded": relative_ratio < min_relative_ratio,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    return {
        "n_words": words.counts,
        "word_chars": sizes
        - count_per_segment(
            ~words.in_word | (words.data & 0xC0 == 0x80), words.text_bounds
        ),
        "n_symbols": count_per_segment(_SYMBOLS[words.data], words.text_bounds),
        "n_dup_lines": np.array(
            [_count_repeated_lines(text) for text in raw], np.int64
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reason == "",
        "reason": pa.array(reason, pa.string(), mask=reason == ""),
        "ratio": ratio,
        "outlying_share": outlier_fraction,
        "relative_ratio": relative_ratio,
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    text_idx, window_starts = words.windows(window_size)
    # Salt the hash with the text index so that identical windows in different texts do not match.
    keys = hash_ngrams(words.hashes()[0], window_starts, window_size) + text_idx.astype(
        np.uint64
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.zeros(len(keys), bool)
    repeated[order[duplicates]] = repeated[order[duplicates + 1]] = True
    span_text_idx, starts, ends = merge_overlapping_windows(
        text_idx[repeated], window_starts[repeated], window_size
    )
    return np.bincount(span_text_idx, ends - starts, len(words.counts)).astype(np.int64)


def _interpolate_limits(
    n_bytes: np.ndarray, table: Sequence[Sequence[float]]
) -> list[np.ndarray]:
    """Interpolate each limit column at ``n_bytes``, by log length. The table's first column holds the lengths."""
    lengths, *columns = np.array(table).T
    return [
        np.interp(np.log(np.maximum(n_bytes, 1)), np.log(lengths), limits)
        for limits in columns
    ]


def _compression_ratios(texts: Iterable[bytes], level: int) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(level=level, write_content_size=False)
    return np.array(
        [len(compressor.compress(text)) / len(text) if text else 0.0 for text in texts]
    )


def _outlier_fractions(
    texts: list[bytes], sizes: np.ndarray, rules: QualityRules
) -> np.ndarray:
    step = rules.chunk_bytes
    chunks = [
        text[start : start + step]
        for text in texts
        for start in range(0, len(text), step)
    ]
    chunk_sizes = np.array([len(chunk) for chunk in chunks], np.int64)
    ratios = _compression_ratios(chunks, rules.level)
    min_ratio, max_ratio = _interpolate_limits(chunk_sizes, rules.bands)
    outlier_sizes = chunk_sizes * ((ratios < min_ratio) | (ratios > max_ratio))
    text_idx = np.repeat(np.arange(len(texts)), -(-sizes // step))
    return np.bincount(text_idx, outlier_sizes, len(texts)) / np.maximum(sizes, 1)


def _relative_compression_ratios(texts: list[bytes], level: int) -> np.ndarray:
    ratios = _compression_ratios((b" ".join(text.split()) for text in texts), level)
    baseline = _compression_ratios(
        (b" ".join(text.translate(None, _PUNCTUATION).split()) for text in texts), level
    )
    return np.divide(ratios, baseline, out=np.zeros(len(texts)), where=baseline > 0)
