"""A cuckoo filter for 64-bit keys that supports deletion and resizing (Fan et al., 2014)."""

from __future__ import annotations

from array import array
from random import Random

BUCKET_SLOTS = 4
INITIAL_BUCKETS = 64
# An insertion overflows after evicting this many fingerprints without finding a free slot.
MAX_KICKS = 500

_EMPTY = 0
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of the key's two candidate buckets.

    Lookups have no false negatives and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, slots: bytes) -> None:
        self.slots = array("H", slots)
        self.buckets = len(self.slots) // BUCKET_SLOTS

    @classmethod
    def empty(cls, num_buckets: int = INITIAL_BUCKETS) -> CuckooFilter:
        """Create an empty filter. `num_buckets` must be a power of two."""
        return cls(bytes(2 * BUCKET_SLOTS * num_buckets))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER >> 32) % self.buckets

    def _homes(self, key: int) -> tuple[int, int, int]:
        fingerprint = key >> 48 & 0xFFFF or 1
        bucket = key % self.buckets
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _slot_of(self, fingerprint: int, *buckets: int) -> int | None:
        for bucket in buckets:
            entries = self.slots[bucket * BUCKET_SLOTS : (bucket + 1) * BUCKET_SLOTS]
            if fingerprint in entries:
                return bucket * BUCKET_SLOTS + entries.index(fingerprint)
        return None

    def __contains__(self, key: int) -> bool:
        return self._slot_of(*self._homes(key)) is not None

    def add(self, key: int) -> bool:
        """Insert a key, returning False on overflow.

        An overflow drops a fingerprint, so the filter must then be rebuilt.
        """
        fingerprint, bucket, alt_bucket = self._homes(key)
        free_slot = self._slot_of(_EMPTY, bucket, alt_bucket)
        if free_slot is None:
            rng = Random(key)
            for _ in range(MAX_KICKS):
                slot = bucket * BUCKET_SLOTS + rng.randrange(BUCKET_SLOTS)
                fingerprint, self.slots[slot] = self.slots[slot], fingerprint
                bucket = self._other(bucket, fingerprint)
                if (free_slot := self._slot_of(_EMPTY, bucket)) is not None:
                    break
            else:
                return False
        self.slots[free_slot] = fingerprint
        return True

    def remove(self, key: int) -> None:
        """Delete a previously added key. Deleting any other key could remove a colliding one."""
        self.slots[self._slot_of(*self._homes(key))] = _EMPTY


class RefCountedCuckooFilter:
    """A cuckoo filter that also stores its keys and their document reference counts (`holders`).

    The stored keys make deletion safe and allow rebuilding at twice the size on overflow.
    """

    def __init__(self, cuckoo_filter: CuckooFilter, holders: dict[int, int]) -> None:
        self.filter, self.holders = cuckoo_filter, holders

    def insert(self, key: int) -> bool:
        """Increment a key's reference count. Return True on a filter hit, even a false positive."""
        hit = key in self.filter
        if hit and key in self.holders:
            self.holders[key] += 1
            return True
        self.holders[key] = 1
        inserted = self.filter.add(key)
        while not inserted:
            self.filter = CuckooFilter.empty(2 * self.filter.buckets)
            inserted = all(map(self.filter.add, self.holders))
        return hit

    def change(self, key: int, holders: int) -> bool:
        """Adjust a key's reference count by `holders`, deleting the key once none are left.

        Return True if any insertion was a filter hit.
        """
        hit = False
        # Every insertion after the first is a hit that only increments the count.
        for _ in range(min(holders, 2)):
            hit, holders = self.insert(key), holders - 1
        if holders and key in self.holders:
            self.holders[key] += holders
            if self.holders[key] <= 0:
                del self.holders[key]
                self.filter.remove(key)
        return hit
