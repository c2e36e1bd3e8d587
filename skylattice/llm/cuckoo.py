"""A cuckoo filter with vectorized insert, lookup and delete."""

from __future__ import annotations

import numpy as np

from skylattice.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_FINGERPRINT_DTYPE = np.dtype("<u2")
_MAX_KICKS = 500


class CuckooFilter:
    """A set of 64-bit keys, stored as 16-bit fingerprints in one of two buckets of four slots.

    It has no false negatives, and a false positive rate of about 1 in 8,000 when full.
    """

    def __init__(self, data: bytes):
        self._slots = (
            np.frombuffer(data, _FINGERPRINT_DTYPE)
            .reshape(-1, _SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct ``keys`` with a load factor of at most 0.5."""
        num_buckets = 1 << (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(
                bytes(num_buckets * _SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize)
            )
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        return self._find(keys) >= 0

    def insert(self, keys: np.ndarray) -> bool:
        """Insert ``keys``. Return False if the filter overflowed, lost keys and must be rebuilt."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            is_free = self._slots[unique_buckets] == 0
            slot = np.where(
                is_free.any(1),
                is_free.argmax(1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(unique_buckets)),
            )
            self._slots[unique_buckets, slot], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self._slots[unique_buckets, slot],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            buckets = self._other(fingerprints, buckets)
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete ``keys``. Deleting a key that was never inserted may remove a colliding key."""
        while len(keys):
            positions = self._find(keys)
            keys = keys[positions >= 0]
            positions = positions[positions >= 0]
            unique_positions, first_idx = np.unique(positions, return_index=True)
            self._slots.flat[unique_positions] = 0
            keys = np.delete(keys, first_idx)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return the flat index of a slot matching each key's fingerprint, or -1 if not found."""
        fingerprints, primary_buckets = self._locate(keys)
        positions = np.full(len(keys), -1)
        for buckets in (primary_buckets, self._other(fingerprints, primary_buckets)):
            key_idx, slot = np.nonzero(self._slots[buckets] == fingerprints[:, None])
            positions[key_idx] = buckets[key_idx] * _SLOTS_PER_BUCKET + slot
        return positions

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys)
        return np.maximum(hashes >> 48, 1).astype(_FINGERPRINT_DTYPE), self._bucket(
            hashes
        )

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(mix64(fingerprints))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._slots) - 1
