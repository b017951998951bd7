"""A cuckoo filter (Fan et al., 2014): a compact probabilistic set of 64-bit hashes that supports deletion.

Lookups have no false negatives, and the false positive rate is at most 1 in 8,000.
"""

from __future__ import annotations

from random import Random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_INITIAL_LOAD_FACTOR = 0.9


class CuckooFilter:
    """A filter with a power-of-two number of buckets, each holding four 16-bit fingerprints. 0 marks an empty slot."""

    def __init__(self, data: bytes):
        self._buckets = np.frombuffer(bytearray(data), "<u2").reshape(
            -1, _SLOTS_PER_BUCKET
        )

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build the smallest filter that fits all of the given distinct hashes."""
        n_buckets = (
            1
            << int(
                len(hashes) / (_SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)
            ).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def _other(
        self, bucket: np.ndarray | int, fingerprint: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the alternate bucket, computed from only the current bucket and the fingerprint."""
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) % len(self._buckets)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints = (hashes >> 40) % 0xFFFF + 1
        primary = hashes % len(self._buckets)
        return np.stack([fingerprints, primary, self._other(primary, fingerprints)])

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._buckets[bucket].tolist()
        if old in fingerprints:
            self._buckets[bucket, fingerprints.index(old)] = new
        return old in fingerprints

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = self._places(hashes)
        return (
            (self._buckets[primary] == fingerprints[:, None])
            | (self._buckets[alternate] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert new hashes. Return False on overflow, after which the filter has lost entries and must be rebuilt."""
        rng = Random(0)
        for fingerprint, primary, bucket in self._places(hashes).T.tolist():
            if self._replace(primary, 0, fingerprint):
                continue
            for _ in range(_MAX_KICKS):
                if self._replace(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(_SLOTS_PER_BUCKET)
                fingerprint, self._buckets[bucket, slot] = (
                    int(self._buckets[bucket, slot]),
                    fingerprint,
                )
                bucket = self._other(bucket, fingerprint)
            else:
                return False
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes. Deleting one that was never inserted may remove an entry with the same fingerprint."""
        for fingerprint, primary, alternate in self._places(hashes).T.tolist():
            if not self._replace(primary, fingerprint, 0):
                self._replace(alternate, fingerprint, 0)
