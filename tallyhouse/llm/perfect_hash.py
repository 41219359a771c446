"""A minimal perfect hash over a fixed set of byte strings (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import hash_values, mix64


class PerfectHash:
    """Maps each of ``n`` distinct keys to a unique slot from 0 to ``n - 1``.

    At each level, the keys are hashed into a bit array. Keys that do not collide set their bit, and the rest move on
    to the next, smaller level. A key's slot is the rank of its bit: the number of bits set before it.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = pending = hash_values(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("The keys must be distinct")
        self._levels = []
        while len(pending):
            positions = _bit_positions(pending, len(self._levels), 2 * len(pending))
            self._levels.append(np.bincount(positions, minlength=2 * len(pending)) == 1)
            pending = pending[~self._levels[-1][positions]]
        self._ranks = np.cumsum(np.concatenate(self._levels), dtype=np.int32) - 1
        self._key_in_slot = np.argsort(self.slots(keys))
        self._keys = pa.array(keys, pa.large_binary())

    def slots(self, values: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each value. Values outside the key set map to an arbitrary slot."""
        hashes = hash_values(values)
        slots = np.zeros(len(values), np.int64)
        pending = np.arange(len(values))
        offset = 0
        for level, bits in enumerate(self._levels):
            positions = _bit_positions(hashes[pending], level, len(bits))
            is_set = bits[positions]
            slots[pending[is_set]] = self._ranks[offset + positions[is_set]]
            pending = pending[~is_set]
            offset = offset + len(bits)
        return slots

    def find(self, values: Sequence[bytes]) -> np.ndarray:
        """Return each value's index in the keys, or -1 if absent. Only the key in its slot is compared."""
        indices = self._key_in_slot[self.slots(values)]
        found = pc.equal(self._keys.take(indices), pa.array(values, pa.large_binary()))
        return np.where(found.to_numpy(zero_copy_only=False), indices, -1)


def _bit_positions(hashes: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(hashes, level) % np.uint64(n_bits)).astype(np.int64)
