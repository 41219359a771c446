"""Remove duplicate passages from a corpus, using a count-min sketch as a prefilter.

1. Build a sketch of each block's sliding windows, then merge the sketches by shard to find candidate duplicates.
   A count-min sketch never underestimates, so there are no false negatives.
2. Group only the candidate windows by a 128-bit fingerprint of their words and count them exactly.
3. In each block, remove the words covered by confirmed duplicate windows.

The merged sketch uses a constant number of counters per window regardless of corpus size, and stays distributed.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import binary_array, lengths_to_offsets, mix64
from tallyhouse.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    route_hashes,
    semi_join,
    pack,
    aggregate_entries,
    unpack,
)
from tallyhouse.llm.corpus import select_id_and_text
from tallyhouse.llm.words import Words, merge_overlapping_windows, hash_ngrams

_ROUTING_SCHEMA = "block long, shard int"
_FINGERPRINT_COLUMNS = ["high", "low"]
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class CountMinSettings:
    """Count-min sketch dimensions. The defaults give a false positive rate of about 1% on unique windows."""

    depth: int = 3
    counters_per_entry: float = 4.0

    def estimates(self, probes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Merge sparse sketches and estimate each entry's count as the minimum of its counters.

        A probe is the 32-bit hash that determines a window's counter in each sketch row. A block's rows are mostly
        empty, so (probe, count) pairs are far more compact than the dense representation.
        """
        width = max(1, round(self.counters_per_entry * len(probes)))
        min_counts = np.full(len(probes), np.inf)
        for row in range(self.depth):
            buckets = (mix64(probes.astype(np.uint64), row) % np.uint64(width)).astype(
                np.int64
            )
            np.minimum(
                min_counts, np.bincount(buckets, counts, width)[buckets], out=min_counts
            )
        return min_counts


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 35,
    sketch: CountMinSettings = CountMinSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs more than once in the corpus.

    All occurrences are removed, including the first and those within one document or in duplicate rows. Duplicates are
    detected on the input only, not on the output. Texts shorter than a window, including null or empty ones, lose nothing.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (zero-based, end-exclusive) and the
    remaining ``text`` per document. Formatting is preserved, except for the whitespace following each removed word.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    blocks = Blocks.store(select_id_and_text(docs), block_bytes)
    n_shards = blocks.count

    def sketch_block(block: pa.Table) -> pa.Table:
        return pack(
            _count_windows(
                _hash_windows(block, Words(block["text"]), width, n_shards), ["probe"]
            )
        )

    def merge_sketches(packets: pa.Table) -> pa.Table:
        entries = unpack(packets)
        estimates = sketch.estimates(
            entries["probe"].to_numpy(), entries["count"].to_numpy()
        )
        return pack(entries.drop_columns("count").filter(estimates >= 2))

    def count_candidates(block: pa.Table, candidates: pa.Table) -> pa.Table:
        windows = _hash_windows(block, Words(block["text"]), width, n_shards)
        return pack(
            _count_windows(
                semi_join(windows, unpack(candidates), ["shard", "probe"]),
                _FINGERPRINT_COLUMNS,
            )
        )

    def remove_duplicates(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        words = Words(block["text"])
        matched = semi_join(
            _hash_windows(block, words, width, n_shards),
            unpack(duplicates),
            _FINGERPRINT_COLUMNS,
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                **_remove_windows(words, np.sort(matched["first"].to_numpy()), width),
            }
        )

    probe_schema = f"{_ROUTING_SCHEMA}, probe array<int>"
    fingerprint_schema = f"{_ROUTING_SCHEMA}, high array<long>, low array<long>"
    sketches = blocks.map(sketch_block, f"{probe_schema}, count array<byte>")
    candidates = sketches.groupBy("shard").applyInArrow(merge_sketches, probe_schema)
    counts = blocks.map_with(
        candidates, count_candidates, f"{fingerprint_schema}, count array<byte>"
    )
    duplicates = counts.groupBy("shard").applyInArrow(
        _confirm_duplicates, fingerprint_schema
    )
    output_schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
    return blocks.map_with(duplicates, remove_duplicates, output_schema)


def _hash_windows(block: pa.Table, words: Words, width: int, n_shards: int) -> pa.Table:
    _, window_starts = words.windows(width)
    high, low = (hash_ngrams(hashes, window_starts, width) for hashes in words.hashes())
    fingerprint = {"high": high.view(np.int64), "low": low.view(np.int64)}
    return pa.table(
        {**route_hashes(block, high, n_shards), **fingerprint, "first": window_starts}
    )


def _count_windows(windows: pa.Table, keys: list[str]) -> pa.Table:
    """Count windows per key, capped at two since that is enough to detect a duplicate."""
    counts = aggregate_entries(
        windows, ["block", "shard", *keys], exact=("first", "count")
    )
    return counts.drop_columns("exact").append_column(
        "count", pc.min_element_wise(counts["exact"], 2).cast("int8")
    )


def _confirm_duplicates(packets: pa.Table) -> pa.Table:
    entries = unpack(packets)
    totals = aggregate_entries(entries, _FINGERPRINT_COLUMNS, total=("count", "sum"))
    duplicates = totals.filter(pc.greater(totals["total"], 1))
    return pack(
        semi_join(entries.drop_columns("count"), duplicates, _FINGERPRINT_COLUMNS)
    )


def _remove_windows(
    words: Words, window_starts: np.ndarray, width: int
) -> dict[str, np.ndarray | pa.Array]:
    """Remove the windows at the word indices in ``window_starts``, which must be sorted ascending."""
    n_docs = len(words.counts)
    doc_indices, starts, ends = merge_overlapping_windows(
        np.searchsorted(words.bounds, window_starts, "right") - 1, window_starts, width
    )
    start_bytes = words.starts[starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_bounds[doc_indices + 1],
    )
    keep_mask = np.ones(len(words.data), bool)
    removed = defaultdict(list)
    for doc_index, start, end, start_byte, end_byte in zip(
        doc_indices, starts, ends, start_bytes, end_bytes, strict=True
    ):
        keep_mask[start_byte:end_byte] = False
        removed[doc_index].append(
            (start - words.bounds[doc_index], end - words.bounds[doc_index])
        )
    lengths = np.diff(words.text_bounds) - np.bincount(
        doc_indices, end_bytes - start_bytes, n_docs
    ).astype(np.int64)
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(doc_indices, ends - starts, n_docs).astype(np.int64),
        "removed": pa.array(
            [removed[doc_index] for doc_index in range(n_docs)], _RANGES_TYPE
        ),
        "text": binary_array(words.data[keep_mask], lengths_to_offsets(lengths)).cast(
            pa.string()
        ),
    }
