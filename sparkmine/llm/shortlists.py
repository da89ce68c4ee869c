"""Track each point's nearest codebook entry across codebook updates (Drake and Hamerly, OPT 2012).

Each point stores its nearest entry with an upper bound on the distance, the next ``b`` entries with ascending lower
bounds, and one outer lower bound on the distance to all other entries. Upper bounds are rounded up to integers and
lower bounds down. Inconclusive cases are resolved with exact squared distances, so rounding never affects assignments.
"""

from dataclasses import dataclass

import numpy as np


@dataclass
class Shortlists:
    """Candidate codebook entries and their distance bounds, with one row per point.

    ``entries`` holds the nearest entry and the next ``b``. ``bounds`` holds their bounds, followed by the outer bound.
    ``far`` is a strict upper bound on the distance between any two points or entries.
    """

    entries: np.ndarray
    bounds: np.ndarray
    far: int

    @classmethod
    def unknown(cls, num_points: int, length: int, far: int) -> "Shortlists":
        """Initialize shortlists of ``length`` runners-up with trivial bounds that prune no entries."""
        bounds = np.zeros((num_points, length + 2), np.int64)
        bounds[:, 0] = far
        return cls(np.tile(np.arange(length + 1), (num_points, 1)), bounds, far)

    @property
    def length(self) -> int:
        """The number of runners-up per point, ``b``."""
        return self.entries.shape[1] - 1

    def resize(self, length: int, codebook_size: int) -> None:
        """Resize each shortlist to ``length`` runners-up.

        When shrinking, the first dropped entry's bound becomes the outer bound. New entries inherit the outer bound.
        """
        self.entries, self.bounds = (
            self.entries[:, : length + 1],
            self.bounds[:, : length + 2],
        )
        if num_missing := length - self.length:
            is_listed = np.zeros((len(self.entries), codebook_size), bool)
            np.put_along_axis(is_listed, self.entries, True, axis=1)
            self.entries = np.hstack(
                [
                    self.entries,
                    is_listed.argsort(axis=1, kind="stable")[:, :num_missing],
                ]
            )
            self.bounds = np.pad(self.bounds, ((0, 0), (0, num_missing)), "edge")

    def loosen(self, shifts: np.ndarray) -> None:
        """Relax the bounds using the triangle inequality, given that each entry moved by at most its shift."""
        self.bounds[:, 0] += shifts[self.entries[:, 0]]
        self.bounds[:, 1:-1] -= shifts[self.entries[:, 1:]]
        self.bounds[:, -1] -= shifts.max()
        self._restore_order()

    def settle(self, points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
        """Move each point's nearest entry to the front of its shortlist, breaking ties by lowest index.

        Returns a histogram of search depths: the number of points whose upper bound reached 0, 1, ... ``b`` lower
        bounds, followed by the number that also reached the outer bound and required a full search.
        """
        depths = np.count_nonzero(self.bounds[:, 1:] <= self.bounds[:, :1], axis=1)
        depth_counts = np.bincount(depths, minlength=self.length + 2)
        for depth in np.flatnonzero(depth_counts[1:]) + 1:
            rows = np.flatnonzero(depths == depth)
            all_entries = np.broadcast_to(
                np.arange(len(codebook)), (len(rows), len(codebook))
            )
            candidates = (
                self.entries[rows, : depth + 1] if depth <= self.length else all_entries
            )
            query_points = points[rows]
            distances = np.column_stack(
                [
                    squared_norms(query_points - codebook[candidate])
                    for candidate in candidates.T
                ]
            )
            order = np.lexsort((candidates, distances))[:, : depth + 1]
            candidates, distances = (
                np.take_along_axis(values, order, axis=1)
                for values in (candidates, distances)
            )
            self.entries[rows, : depth + 1] = candidates[:, : self.length + 1]
            self.bounds[rows, depth] = self.far
            self.bounds[rows, : order.shape[1]] = floor_sqrt(distances)
            self.bounds[rows, 0] = ceil_sqrt(distances[:, 0])
        self._restore_order()
        return depth_counts

    def _restore_order(self) -> None:
        self.bounds[:, :0:-1] = np.minimum.accumulate(self.bounds[:, :0:-1], axis=1)
        self.bounds.clip(0, self.far, out=self.bounds)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms of int64 vectors along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def floor_sqrt(squares: np.ndarray) -> np.ndarray:
    """Return the exact floor of the square root of each integer. Inputs must be below 2**62."""
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares) + ((roots + 1) * (roots + 1) <= squares)


def ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    """Return the exact ceiling of the square root of each integer. Inputs must be below 2**62."""
    roots = floor_sqrt(squares)
    return roots + (roots * roots < squares)
