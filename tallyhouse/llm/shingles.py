"""Document shingle sets, and prefix filtering to partition a similarity join without false negatives.

With shingles globally ordered by ascending frequency, two sets that are 80% similar must share a shingle in their
prefixes, the first fifth of each (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each shingle maps to one join partition, or
*cell*, keyed by the first row containing it, and each document is assigned to the cells of its prefix. Similar documents
therefore always share a cell, near-duplicates need few assignments, and documents with a unique prefix need none.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import lengths_to_offsets, split_by_offsets
from tallyhouse.llm.blocks import (
    ROW_INDEX_BITS,
    Blocks,
    route_hashes,
    pack,
    aggregate_entries,
    unpack,
)
from tallyhouse.llm.words import Words, hash_ngrams

_PROFILE_SCHEMA = "row_no long, doc_id long, n_shingles long, set_key binary, seats array<struct<cell: long, reach: long>>"


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "ShingleSets":
        """Build ASCII-lowercased word shingles. A text under ``width`` words yields one, or none if it has no words."""
        words = Words(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, width)
        counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        doc_indices, starts = words.leading(counts)
        hashes = hash_ngrams(words.hashes()[0], starts, lengths[doc_indices])
        for doc_hashes in split_by_offsets(hashes, lengths_to_offsets(counts)):
            doc_hashes.sort()
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        return cls(
            hashes[is_distinct],
            lengths_to_offsets(
                np.bincount(doc_indices[is_distinct], minlength=len(counts))
            ),
        )


def profile_documents(blocks: Blocks, width: int, threshold_pct: int) -> DataFrame:
    """Return each row's shingle count (``n_shingles``), set fingerprint (``set_key``) and prefix entries (``seats``).

    A prefix entry holds a ``cell`` and its ``reach``: an upper bound on the number of shingles the document shares
    with another, given that their first shared shingle belongs to that cell.
    """
    n_shards = blocks.count

    def count_shingles(block: pa.Table) -> pa.Table:
        entries = _build_shingle_entries(
            block, ShingleSets.of(block["text"], width), n_shards
        )
        block_counts = aggregate_entries(
            entries,
            ["block", "shard", "probe"],
            place=("place", "min"),
            count=("place", "count"),
        )
        return pack(
            block_counts.set_column(4, "count", block_counts["count"].cast("int32"))
        )

    def profile_block(block: pa.Table, shared: pa.Table) -> pa.Table:
        sets = ShingleSets.of(block["text"], width)
        set_keys = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in split_by_offsets(sets.hashes, sets.bounds)
        ]
        prefix_entries = _build_prefix_entries(
            _build_shingle_entries(block, sets, n_shards),
            unpack(shared),
            sets.bounds,
            threshold_pct,
        )
        columns = {
            "n_shingles": np.diff(sets.bounds),
            "set_key": pa.array(set_keys, pa.binary()),
            "seats": prefix_entries,
        }
        return pa.table(
            {"row_no": block["row_no"], "doc_id": block["doc_id"], **columns}
        )

    probe_schema = "block long, shard int, probe array<int>"
    counts = blocks.map(
        count_shingles, f"{probe_schema}, place array<short>, count array<int>"
    )
    shared = counts.groupBy("shard").applyInArrow(
        _find_shared_shingles, f"{probe_schema}, total array<long>, cell array<long>"
    )
    return blocks.map_with(shared, profile_block, _PROFILE_SCHEMA)


def _build_shingle_entries(
    block: pa.Table, sets: ShingleSets, n_shards: int
) -> pa.Table:
    """Return each shingle's routing columns and its document's index within the block (``place``)."""
    doc_indices = np.repeat(np.arange(len(block), dtype=np.int16), np.diff(sets.bounds))
    return pa.table(
        {**route_hashes(block, sets.hashes, n_shards), "place": doc_indices}
    )


def _find_shared_shingles(packets: pa.Table) -> pa.Table:
    """Find each block's shingles that occur in multiple documents. Probe collisions only add extra prefix entries."""
    entries = unpack(packets)
    row_numbers = (entries["block"].to_numpy() << ROW_INDEX_BITS) + entries[
        "place"
    ].to_numpy()
    numbered = entries.append_column("row_no", pa.array(row_numbers))
    totals = aggregate_entries(
        numbered, ["probe"], total=("count", "sum"), cell=("row_no", "min")
    )
    shared = totals.filter(pc.greater(totals["total"], 1))
    shared_entries = entries.select(["block", "shard", "probe"]).join(
        shared, "probe", join_type="inner", use_threads=False
    )
    return pack(shared_entries.sort_by("cell"))


def _build_prefix_entries(
    entries: pa.Table, shared: pa.Table, offsets: np.ndarray, threshold_pct: int
) -> pa.Array:
    """Build per-document prefix entries. Unique shingles sort first, so ``shared`` ones are counted from the end."""
    join_keys = ["shard", "probe"]
    matched = entries.select([*join_keys, "place"]).join(
        shared, join_keys, join_type="inner", use_threads=False
    )
    # Shingles with the same frequency and cell form a contiguous run, and only the start of each run matters.
    sort_keys = ["place", "total", "cell"]
    runs = aggregate_entries(matched, sort_keys, length=("probe", "count")).sort_by(
        [(name, "ascending") for name in sort_keys]
    )
    doc_indices = runs["place"].to_numpy()
    run_offsets = lengths_to_offsets(runs["length"].to_numpy())
    max_overlap = (
        run_offsets[np.searchsorted(doc_indices, doc_indices, "right")]
        - run_offsets[:-1]
    )
    in_prefix = 100 * max_overlap >= threshold_pct * np.diff(offsets)[doc_indices]

    prefix_runs = runs.append_column("reach", pa.array(max_overlap)).filter(in_prefix)
    prefix_entries = aggregate_entries(
        prefix_runs, ["place", "cell"], reach=("reach", "max")
    ).sort_by("place")
    fields = [prefix_entries[name].combine_chunks() for name in ("cell", "reach")]
    entry_offsets = np.searchsorted(
        prefix_entries["place"].to_numpy(), np.arange(len(offsets))
    )
    return pa.ListArray.from_arrays(
        entry_offsets, pa.StructArray.from_arrays(fields, ["cell", "reach"])
    )
