"""An R-tree over the count vectors of sets (Zhang, Li, Wang, Zhang, Xing and Yuan, ICDE 2017).

Each set's elements are hashed into groups, and the set is represented by its vector of per-group counts. Within a
group, two sets cannot share more elements than the smaller count, so the sum of the element-wise minima is an upper
bound on their overlap. The same sum against a bounding box's upper corner bounds the overlap with every set in the box.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_FAN_OUT = 16
_FEWEST_GROUPS, _MOST_GROUPS = 64, 4_096


def meets_jaccard_threshold(overlap, size, other_size, threshold_pct: int):
    """Check whether the Jaccard similarity is at least ``threshold_pct``. Accepts scalars, arrays or columns."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


@dataclass(frozen=True)
class _Level:
    """One tree level: the upper corner, minimum set size and maximum overlap bound of each bounding box."""

    corners: np.ndarray
    smallest: np.ndarray
    reach: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.corners), _FAN_OUT)
        return _Level(
            np.maximum.reduceat(self.corners, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.reach, starts),
        )


class CountTree:
    """A bulk-loaded R-tree over sets of 64-bit hashes. ``reach`` is a known upper bound on each set's overlap."""

    def __init__(self, sets: Sequence[np.ndarray], reach: Sequence[int]):
        sizes = np.array([len(hashes) for hashes in sets])
        # The bound is only tight when most groups contain at most one element of a set.
        self._groups = min(max(2 * int(sizes.mean()), _FEWEST_GROUPS), _MOST_GROUPS)
        points = np.stack([self._point(hashes) for hashes in sets])
        self._order = _bulk_load_order(points, np.arange(len(sets)))
        self._levels = [
            _Level(
                points[self._order], sizes[self._order], np.array(reach)[self._order]
            )
        ]
        while len(self._levels[0].corners) > _FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def candidates(
        self, query_set: np.ndarray, reach: int, threshold_pct: int
    ) -> np.ndarray:
        """Return the indices of sets whose similarity upper bound against ``query_set`` meets ``threshold_pct``."""
        point = self._point(query_set)
        boxes = np.zeros(1, np.int64)
        for level in self._levels:
            boxes = (boxes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            boxes = boxes[boxes < len(level.corners)]
            count_bound = np.minimum(level.corners[boxes], point).sum(
                axis=1, dtype=np.uint32
            )
            max_overlap = np.minimum(count_bound, np.minimum(level.reach[boxes], reach))
            boxes = boxes[
                meets_jaccard_threshold(
                    max_overlap, len(query_set), level.smallest[boxes], threshold_pct
                )
            ]
        return self._order[boxes]

    def _point(self, hashes: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            (hashes % np.uint64(self._groups)).astype(np.int64), minlength=self._groups
        )
        return counts.astype(np.min_scalar_type(counts.max()))


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` for spatial locality by recursively splitting on the dimension with the highest variance."""
    if len(indices) <= _FAN_OUT:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split = 2 ** (len(indices) - 1).bit_length() // 2
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )
