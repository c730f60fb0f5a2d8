"""Sort keys on several Hilbert curves, each using its own shifted random projection of the vectors.

Nearby vectors tend to have nearby keys unless a grid boundary separates them. Each curve uses a
different projection and shift, so neighbours are rarely separated on every curve (Liao, Lopez and
Leutenegger, "High Dimensional Similarity Search with Space Filling Curves", 2001).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.common.vectors import normalize_rows

_NUM_AXES = 7
_BITS_PER_AXIS = 9


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates.

    See Skilling, "Programming the Hilbert Curve" (2004). A key has ``bits`` bits per axis and at most 63 in total.
    """
    axes = np.array(coordinates.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
    # Interleaved level by level, the bits now form the Gray code of the key.
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of ``count`` curves for vectors with up to ``width`` dimensions and a norm of at most ``radius``.

    An extra dimension maps every candidate onto the unit sphere and every query onto its equator. This
    reduces maximum inner product search to minimising Euclidean distance, which is what the curves preserve.
    """

    count: int
    width: int
    radius: float
    seed: int = 0

    def candidate_keys(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return self._keys(np.hstack([scaled, extra_dim]))

    def query_keys(self, vectors: np.ndarray) -> np.ndarray:
        return self._keys(np.pad(normalize_rows(vectors), ((0, 0), (0, 1))))

    def _keys(self, points: np.ndarray) -> np.ndarray:
        rng, keys = np.random.default_rng(self.seed), []
        for _ in range(self.count):
            # Projections of a unit vector are standard normal; tanh makes them roughly uniform on [0, 1].
            uniform = (
                1
                + np.tanh(
                    0.8 * points @ rng.standard_normal((self.width + 1, _NUM_AXES))
                )
            ) / 2
            shifted = (uniform + rng.random(_NUM_AXES)) / 2
            keys.append(
                hilbert_keys(np.floor(shifted * 2**_BITS_PER_AXIS), _BITS_PER_AXIS)
            )
        return np.column_stack(keys)
