"""Word splitting and n-gram hashing for batches of texts. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.batches import binary_array, lengths_to_offsets, byte_view, mix64

_BASE = 0xD1342543DE82EF95
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text ``i`` spans the bytes ``data[text_bounds[i]:text_bounds[i + 1]]`` and the word indices from ``bounds[i]`` to
    ``bounds[i + 1]`` (exclusive). Word ``j`` spans the bytes ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_bounds = byte_view(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def leading(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document and word indices of the first ``counts[i]`` words of each document ``i``."""
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            doc_indices,
            np.arange(len(doc_indices))
            + (self.bounds - lengths_to_offsets(counts))[doc_indices],
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and start word index of each ``width``-word sliding window within a document."""
        return self.leading(np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, as an array of shape ``(2, n_words)``."""
        encoded = binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    """Compute 64-bit polynomial rolling hashes of the n-grams at ``starts``. The cost is independent of ``length``."""
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * _powers(_BASE, len(word_hashes)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + length] - prefix_sums[starts])
        * _powers(_INVERSE_BASE, len(word_hashes))[starts]
    )


def merge_overlapping_windows(
    doc_indices: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted windows that overlap or are adjacent. Return each range's document index, start and exclusive end."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > width) | (np.diff(doc_indices) > 0)
    return (
        doc_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + width,
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
