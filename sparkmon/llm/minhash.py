"""Word shingling, MinHash LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_HASH_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BATCH_SIZE = 2048


def shingle_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each ``width``-word shingle, in order. Requires at least ``width`` words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.correlate(hashes, np.full(width, _HASH_BASE, np.uint64).cumprod()).view(
        np.int64
    )


def sliding_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the minimum hashes over all sliding windows of size ``width``."""
    positions = sliding_window_view(hashes, width).argmin(axis=1) + np.arange(
        len(hashes) - width + 1
    )
    return positions[np.diff(positions, prepend=-1) > 0]


class Banding:
    """The most selective LSH banding within ``max_hashes`` hashes that achieves ``recall`` at ``threshold``."""

    def __init__(self, threshold: float, recall: float, max_hashes: int):
        def required_bands(rows: int) -> int:
            return (
                math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                if threshold < 1
                else 1
            )

        self.rows = max(
            (
                rows
                for rows in range(1, max_hashes + 1)
                if rows * required_bands(rows) <= max_hashes
            ),
            default=1,
        )
        self.bands = required_bands(self.rows)
        self._multipliers = (
            np.random.default_rng(0).integers(2**63, size=(self.bands * self.rows, 1))
            | 1
        )

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per band."""
        starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        minima = [
            (self._multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            )
            for start in starts
        ]
        return np.min(minima, axis=0).reshape(self.bands, self.rows).sum(axis=1)


def jaccard(
    shingles: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise Jaccard similarity between the shingle sets indexed by ``left`` and ``right``.

    Each set must contain distinct hashes. Entries that compare a set with itself are not valid.
    """
    sizes = np.array([len(hashes) for hashes in shingles])
    _, columns, counts = np.unique(
        np.concatenate(shingles), return_inverse=True, return_counts=True
    )
    is_shared = counts[columns] > 1
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
    intersection = np.zeros((len(left), len(right)))
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(sizes), min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)
