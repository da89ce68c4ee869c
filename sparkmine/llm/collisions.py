"""Query-aware locality-sensitive hashing (Huang et al., VLDB 2015): collision counting over sorted random projections.

Unit vectors are projected onto Gaussian directions, where the difference between two vectors at distance ``d`` is
normally distributed with standard deviation ``d``. Two vectors collide in a projection if one lies in the window
centred on the other, and a pair with enough collisions is a candidate. Projections are quantized to 256 levels, and
windows are rounded outwards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from sparkmine.kernels.bitmaps import pack_bitmaps

MAX_SIGN_BITS = 31
MAX_HASH_TABLES = 1_000

# Window half-width, as a multiple of the maximum match distance. Wider windows need fewer projections but filter less.
_HALF_WINDOW = 1.5
# The quantization levels cover four standard deviations of a projection on either side of zero.
_LEVELS, _LEVELS_PER_UNIT = 256, 32
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class CollisionSearch:
    """Finds a pair at exactly ``min_cosine`` with a probability of at least ``recall``, and closer pairs more often.

    The cost model assumes that replicating a vector to one more bucket costs as much as searching a bucket of
    ``bucket_size`` vectors.
    """

    min_cosine: float = 0.98
    recall: float = 0.999999
    projections: int = 32
    seed: int = 42
    bucket_size: int = 2_048

    def __post_init__(self) -> None:
        if not (
            -1 <= self.min_cosine <= 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Needs a cosine from -1 to 1, a recall between 0 and 1, and 1 to 255 projections"
            )

    @property
    def radius(self) -> float:
        """The maximum Euclidean distance between matching unit vectors, plus a rounding tolerance."""
        return math.sqrt(2 - 2 * self.min_cosine) + 1e-6

    @property
    def reach(self) -> int:
        """The half-width of a window, in quantization levels."""
        return math.ceil(_HALF_WINDOW * self.radius * _LEVELS_PER_UNIT)

    @property
    def min_collisions(self) -> int:
        """The highest threshold whose binomial lower tail uses at most half the false negative budget, ``1 - recall``."""
        n = self.projections
        p = math.erf(self.reach / _LEVELS_PER_UNIT / self.radius / math.sqrt(2))
        tails = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(tail <= (1 - self.recall) / 2 for tail in tails)

    @property
    def deals_by_signs(self) -> dict[int, int]:
        """For each number of sign bits, the fewest hash tables that fit the other half of the false negative budget."""
        same_sign_prob = 1 - 2 * math.asin(min(self.radius / 2, 1)) / math.pi
        max_miss_prob = (1 - self.recall) / 2
        miss_probs = {
            sign_bits: 1 - same_sign_prob**sign_bits
            for sign_bits in range(1, MAX_SIGN_BITS + 1)
        }
        return {0: 1} | {
            sign_bits: math.ceil(math.log(max_miss_prob, p))
            for sign_bits, p in miss_probs.items()
            if p**MAX_HASH_TABLES <= max_miss_prob
        }

    def levels(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the quantized projections, with one row per vector and one byte per projection."""
        directions = np.random.default_rng([self.seed, 0]).normal(
            size=(self.projections, unit_vectors.shape[1])
        )
        return np.clip(
            unit_vectors @ directions.T * _LEVELS_PER_UNIT + _LEVELS // 2,
            0,
            _LEVELS - 1,
        ).astype(np.uint8)

    def buckets(self, unit_vectors: np.ndarray, sign_bits: int) -> np.ndarray:
        """Return the LSH bucket ids, with one row per vector and one column per hash table."""
        hyperplanes = np.random.default_rng([self.seed, 1]).normal(
            size=(self.deals_by_signs[sign_bits], unit_vectors.shape[1], sign_bits)
        )
        return np.column_stack(
            [
                (unit_vectors @ planes > 0) @ (1 << np.arange(sign_bits))
                for planes in hyperplanes
            ]
        ).astype(np.int32)

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray, is_self_join: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices, target indices and a mask of the pairs with enough collisions.

        ``queries`` and ``targets`` are outputs of ``levels``. In a self-join, each query is paired only with later
        targets. A window is a contiguous range of the targets sorted by level, so it is the difference of two
        cumulative bitmaps. Collisions are summed with bitwise arithmetic, covering 64 pairs per operation.
        """
        centres = np.arange(_LEVELS)
        target_indices = np.arange(len(targets))
        window_starts, window_ends = np.clip(
            [centres - self.reach, centres + self.reach + 1], 0, _LEVELS
        )
        level_bitmaps = (
            pack_bitmaps(levels + 1, target_indices, _LEVELS + 1, len(targets))
            for levels in targets.T.astype(np.int64)
        )
        windows = [
            cumulative[window_ends] ^ cumulative[window_starts]
            for cumulative in map(np.bitwise_or.accumulate, level_bitmaps)
        ]
        min_collisions = self.min_collisions
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            candidate_bitmaps = _bits_set_in_at_least(
                min_collisions,
                [window[levels] for window, levels in zip(windows, batch.T)],
            )
            rows = np.flatnonzero(
                np.bitwise_count(candidate_bitmaps).sum(axis=1) > is_self_join
            )
            is_candidate = np.unpackbits(
                candidate_bitmaps[rows].view(np.uint8), 1, len(targets), "little"
            ).view(bool)
            if is_self_join:
                is_candidate &= start + rows[:, None] < target_indices
            if len(columns := np.flatnonzero(is_candidate.any(axis=0))):
                yield start + rows, columns, is_candidate[:, columns]


def _bits_set_in_at_least(threshold: int, bitmaps: list[np.ndarray]) -> np.ndarray:
    """Return the bits set in at least ``threshold`` bitmaps, using bit-sliced addition and comparison, LSB first."""
    meets_threshold = ~np.zeros_like(bitmaps[0])
    while bitmaps:
        sum_bit = bitmaps[-1] if len(bitmaps) % 2 else np.zeros_like(meets_threshold)
        carries = []
        for left, right in zip(bitmaps[::2], bitmaps[1::2]):
            half_sum = left ^ right
            carries.append(left & right | half_sum & sum_bit)
            sum_bit ^= half_sum
        meets_threshold = (
            meets_threshold & sum_bit if threshold % 2 else meets_threshold | sum_bit
        )
        bitmaps, threshold = carries, threshold // 2
    return meets_threshold
