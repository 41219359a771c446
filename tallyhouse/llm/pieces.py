"""Cache token ids so that each distinct piece of text is tokenized once per task.

Byte-level BPE pre-tokenizes a text with ``SPLIT_PATTERN``, and no token crosses a match boundary. Texts are split into
pieces at guaranteed match boundaries, which follow nearly every word, so most pieces are cache hits.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import binary_array, byte_lookup_table, byte_view, mix64

# GPT-2 pre-tokenization pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_LISTS = pa.list_(pa.int32())

_PIECES_PER_CALL = 2_048
_ALPHANUMERIC = byte_lookup_table((string.ascii_letters + string.digits).encode())


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class PieceCache:
    """Encodes texts piece by piece with ``encode_pieces``, caching up to about ``capacity`` bytes of results.

    The cache is direct-mapped: a piece hashes to one slot, which points to the last piece stored there. It is not
    cleared when full, since frequent pieces appear early.
    """

    def __init__(
        self, encode_pieces: Callable[[list[str]], pa.Array], capacity: int = 40 << 20
    ):
        self._encode_pieces = encode_pieces
        self._room = capacity
        self._pieces = _RaggedBuffer(np.dtype(np.uint8), capacity)
        self._ids = _RaggedBuffer(np.dtype(np.int32), capacity)
        # Unused slots point to the empty entry, which never matches because pieces are non-empty.
        self._slots = np.zeros(capacity // 8 + 1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        data, text_offsets = byte_view(texts)
        splits = _find_safe_split_points(data, text_offsets)
        pieces = binary_array(data, splits).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(splits, text_offsets)
        ].astype(np.int64)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        slots = _hash_prefix_suffix(pieces) % np.uint64(len(self._slots))
        entries = self._slots[slots]
        cached_pieces = binary_array(self._pieces.values, self._pieces.bounds).take(
            entries
        )
        is_miss = pc.not_equal(cached_pieces, pieces).to_numpy(zero_copy_only=False)
        misses = pieces.filter(is_miss)
        batches = (
            misses[start : start + _PIECES_PER_CALL]
            for start in range(0, len(misses), _PIECES_PER_CALL)
        )
        miss_ids = [
            self._encode_pieces(batch.cast(pa.large_string()).to_pylist())
            for batch in batches
        ]
        hit_ids = pa.LargeListArray.from_arrays(
            self._ids.bounds, self._ids.values
        ).take(entries[~is_miss])
        all_ids = pa.concat_arrays([hit_ids.cast(ID_LISTS), *miss_ids])
        self._remember(slots[is_miss], misses, all_ids[len(hit_ids) :])
        return all_ids.take(
            np.where(is_miss, len(hit_ids) + is_miss.cumsum(), (~is_miss).cumsum()) - 1
        )

    def _remember(self, slots: np.ndarray, pieces: pa.Array, ids: pa.Array) -> None:
        data, offsets = byte_view(pieces)
        tokens = ids.flatten().to_numpy()
        required_bytes = data.nbytes + tokens.nbytes + 2 * offsets.nbytes
        if required_bytes <= self._room:
            self._room -= required_bytes
            self._slots[slots] = self._pieces.add(data, offsets)
            self._ids.add(tokens, ids.offsets.to_numpy())


class _RaggedBuffer:
    """An append-only ragged array whose first entry is empty. It is preallocated, so appends never reallocate."""

    def __init__(self, kind: np.dtype, n_bytes: int):
        self.values = np.empty(n_bytes // kind.itemsize, kind)
        self._all_bounds = np.zeros(n_bytes // 8 + 2, np.int64)
        self.bounds = self._all_bounds[:2]

    def add(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append the entries of ``values`` delimited by ``offsets``, and return their indices."""
        first_idx = len(self.bounds) - 1
        n_used = self.bounds[-1]
        self.values[n_used : n_used + len(values)] = values
        self.bounds = self._all_bounds[: first_idx + len(offsets)]
        self.bounds[first_idx:] = offsets - offsets[0] + n_used
        return np.arange(first_idx, len(self.bounds) - 1)


def _hash_prefix_suffix(pieces: pa.Array) -> np.ndarray:
    """Hash each piece's length and up to eight bytes from each end, which covers most pieces entirely."""
    data, offsets = byte_view(pieces)
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.diff(offsets)
    widths = np.minimum(lengths, 8)
    head, tail = (
        windows[pos] << (64 - 8 * widths).astype(np.uint64)
        for pos in (offsets[:-1], offsets[1:] - widths)
    )
    return mix64(mix64(head + lengths.astype(np.uint64)) ^ tail)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where a ``SPLIT_PATTERN`` match ends and earlier matches do not depend on the following text."""
    # In UTF-8, non-ASCII whitespace is encoded as C2 plus one byte, or as E1, E2 or E3 plus two bytes.
    non_space = data > 0x20
    non_space[1:] &= data[:-1] != 0xC2
    non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_newline = data == ord("\n")

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = non_space[:-1] & ((data[1:] == ord(" ")) | is_newline[1:])
    before_punct = np.flatnonzero((data[1:] > 0x20) & (data[1:] < ord("0")))
    is_split[before_punct[_ALPHANUMERIC[data[before_punct]]] + 1] = True
    line_starts = np.flatnonzero(non_space[:-2] & is_newline[1:-1]) + 2
    is_split[line_starts[_ALPHANUMERIC[data[line_starts]]]] = True
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
