"""Size-bounded Arrow batch processing and NumPy views over Arrow string data."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with batches of about ``BATCH_BYTES``, unless the session already sets a batch size.

    The batch functions need about 20x the batch size in memory, so Spark's default of 64 MB is too large.
    """

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        # The Python worker outlives the task and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()

    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return df.mapInArrow(apply_and_release, schema)


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    array = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the data. Inverse of ``byte_view``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into one view per pair of consecutive offsets."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, using the SplitMix64 constants."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)
