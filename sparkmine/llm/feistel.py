"""A keyed pseudo-random permutation of ``range(size)`` for any size, computed without a lookup table or a sort."""

from dataclasses import dataclass

import numpy as np
import xxhash

ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway, CT-RSA 2002). Not cryptographically secure.

    The network's domain is the smallest power of four that is at least ``size``. Out-of-range outputs are permuted
    again until they are in range, which takes fewer than four passes on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, range(ROUNDS))

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, range(ROUNDS)[::-1])

    def _walk(self, indices: np.ndarray, rounds: range) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} have a place")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_index in rounds:
                left, right = right, left ^ (
                    _splitmix64(
                        right + xxhash.xxh64_intdigest(self.key.encode(), round_index)
                    )
                    & mask
                )
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output mixing function of the SplitMix64 generator."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
