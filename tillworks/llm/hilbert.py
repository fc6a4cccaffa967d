"""Compute sort keys along randomly projected and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_KEY_BITS = 63
# Each curve's cube is padded by this fraction so the data can be randomly shifted within it.
_SHIFT = 0.25


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `bits`-bit coordinates (Skilling, 2004)."""
    axes = list(coords.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    parity = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class Curves:
    """A family of `count` Hilbert curves, each over `axes` random orthogonal projection axes.

    `centres` maps a vector dimension to the mean of the unit vectors of that dimension, if known.
    """

    count: int = 16
    axes: int = 12
    seed: int = 0
    centres: dict[int, np.ndarray] = field(default_factory=dict)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each unit vector, with one row per curve."""
        dim = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dim])
        n_axes = min(self.axes, dim)
        centre = self.centres.get(dim, np.zeros(dim))
        bits = min(_KEY_BITS // n_axes, 30)
        std = np.sqrt(max(1 - centre @ centre, 0.01) / dim)
        keys = []
        for _ in range(self.count):
            projection, _ = np.linalg.qr(rng.standard_normal((dim, n_axes)))
            # Approximate the normal CDF so that vectors are spread evenly across cells.
            uniform = 0.5 + 0.5 * np.tanh(
                0.85 * ((unit_vectors - centre) @ projection) / std
            )
            shifted = (uniform + rng.uniform(0, _SHIFT, n_axes)) / (1 + _SHIFT)
            keys.append(hilbert_keys(shifted * 2**bits, bits))
        return np.array(keys)
