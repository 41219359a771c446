"""Byte-level BPE encoding and decoding from a rank table, producing the same token IDs as tiktoken.

Pre-tokens that are in the vocabulary are looked up with a minimal perfect hash. All others are merged from their
bytes, using a linked list of parts and a min-heap of adjacent pairs ordered by rank.
"""

import base64
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    Batches,
    binary_array,
    lengths_to_offsets,
    byte_view,
    map_batches,
)
from tallyhouse.llm.corpus import doc_id, select_id_and_text
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.pieces import ID_LISTS, SPLIT_PATTERN, PieceCache

ID_TYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"


class Vocabulary:
    """BPE tokens ordered by rank. A token's rank is also its ID."""

    def __init__(self, tokens: list[bytes]):
        if sum(len(token) == 1 for token in tokens) != 256:
            raise ValueError("Every single byte must be a token")
        self.tokens = pa.array(tokens, pa.large_binary())
        self.index = PerfectHash(tokens)

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one Base64 token and its rank per line. Executors do not need the file."""
        fields = Path(path).read_bytes().split()
        ranked = sorted(
            zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]), strict=True)
        )
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"The ranks in {path} do not run from 0 without gaps")
        return cls([token for _, token in ranked])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    Null or empty text produces no tokens. Special tokens are not supported and are encoded as ordinary text.
    """
    return map_batches(
        select_id_and_text(docs),
        lambda batches: _encode(batches, vocabulary),
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token IDs, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    Null ``ids`` decode to empty bytes, and an unknown token ID raises an error. The output is binary because a slice
    of a token sequence may end in the middle of a multi-byte character.
    """
    schema = "doc_id long, ids binary, decoded binary"
    return map_batches(
        encoded.select(doc_id(), "ids"),
        lambda batches: _decode(batches, vocabulary),
        schema,
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``encode`` columns plus the ``decoded`` bytes, using one Python worker instead of two."""

    def encode_and_decode(batches: Batches) -> Batches:
        return _decode(_encode(batches, vocabulary), vocabulary)

    return map_batches(
        select_id_and_text(docs),
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


def merge_bytes(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in rank order, leftmost first on ties, and return the token IDs. Runs in ``O(n log n)``."""
    size, get_rank = len(pre_token), ranks.get
    # Linked list indexed by start offset: each part's end (0 once merged away) and the previous part's start.
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(pre_token[previous[start] : end])) is not None:
            heappush(heap, (rank, previous[start], end))
        if end < size and (rank := get_rank(pre_token[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [
        ranks[pre_token[start : ends[start]]] for start in range(size) if ends[start]
    ]


def _encode(batches: Batches, vocabulary: Vocabulary) -> Batches:
    ranks = {
        token: rank
        for rank, token in enumerate(vocabulary.tokens.to_numpy(zero_copy_only=False))
    }
    cache = PieceCache(lambda pieces: _encode_pieces(pieces, vocabulary.index, ranks))
    for batch in batches:
        ids, offsets = cache.encode(batch["text"])
        packed = binary_array(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": packed}
        )


def _decode(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in batches:
        id_bytes, offsets = byte_view(batch["ids"])
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("ids must hold whole 32-bit integers")
        data, token_offsets = byte_view(vocabulary.tokens.take(id_bytes.view(ID_TYPE)))
        decoded = binary_array(data, token_offsets[offsets // ID_TYPE.itemsize])
        yield batch.append_column("decoded", decoded.cast(pa.binary()))


def _encode_pieces(
    pieces: list[str], index: PerfectHash, ranks: dict[bytes, int]
) -> pa.Array:
    matches = list(map(regex.compile(SPLIT_PATTERN).findall, pieces))
    pre_tokens = [
        match.encode() for piece_matches in matches for match in piece_matches
    ]
    vocab_ids = index.find(pre_tokens).tolist()
    merged = [
        [rank] if rank >= 0 else merge_bytes(text, ranks)
        for text, rank in zip(pre_tokens, vocab_ids, strict=True)
    ]
    ids = pa.array(merged, ID_LISTS)
    return pa.ListArray.from_arrays(
        ids.offsets.take(lengths_to_offsets(list(map(len, matches)))), ids.values
    )
