"""A pseudorandom permutation of `range(size)` that tasks can compute independently, without a lookup table or sort."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed Feistel network over the next power of four, with cycle-walking. Not cryptographically secure."""

    size: int
    key: str

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def invert(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the network to each index until the result is below `size`, in fewer than four passes on average."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        half_mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for round_key in round_keys:
                left, right = right, left ^ (
                    _splitmix64_finalize(right ^ round_key) & half_mask
                )
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
