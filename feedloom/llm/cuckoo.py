"""A cuckoo filter: an approximate set of 64-bit hashes that also forgets them."""

from __future__ import annotations

import numpy as np

_SLOTS = 4
_KICKS = 500


class CuckooFilter:
    """Buckets of four 16-bit marks; a hash has two buckets, each found from the other.

    A contained hash is always found; another one is with a chance of about 1 in
    8,000.  Once a mark finds no room the filter is full and contains everything,
    which costs its users time but no correctness.
    """

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks

    @classmethod
    def sized(cls, hashes: int) -> CuckooFilter:
        """An empty filter with room for so many hashes and as many again."""
        buckets = 1 << max(4, int(2 * hashes / _SLOTS).bit_length())
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def dump(self) -> bytes:
        return self.marks.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.asarray(hashes, np.int64).view(np.uint64)
        marks = (hashes & np.uint64(0xFFFF)) | np.uint64(1)
        last = np.uint64(max(len(self.marks) - 1, 0))
        first = hashes >> np.uint64(16) & last
        return marks.astype(np.uint16), first, first ^ (marks * np.uint64(0x5BD1E995) & last)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, whether it may be in the set."""
        if not len(self.marks):
            return np.ones(len(hashes), bool)
        marks, first, second = self._places(hashes)
        return ((self.marks[first] == marks[:, None]) | (self.marks[second] == marks[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes that are not in the set."""
        last = len(self.marks) - 1
        for mark, *buckets in zip(*(x.tolist() for x in self._places(hashes)), strict=True):
            if last < 0:
                return
            for bucket in buckets:
                free = np.flatnonzero(self.marks[bucket] == 0)
                if len(free):
                    self.marks[bucket, free[0]] = mark
                    break
            else:
                bucket = buckets[1]
                for kick in range(_KICKS):
                    slot = kick % _SLOTS
                    mark, self.marks[bucket, slot] = int(self.marks[bucket, slot]), mark
                    bucket ^= mark * 0x5BD1E995 & last
                    free = np.flatnonzero(self.marks[bucket] == 0)
                    if len(free):
                        self.marks[bucket, free[0]] = mark
                        break
                else:
                    self.marks, last = np.zeros((0, _SLOTS), np.uint16), -1

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes that are in the set."""
        if not len(self.marks):
            return
        for mark, *buckets in zip(*(x.tolist() for x in self._places(hashes)), strict=True):
            for bucket in buckets:
                found = np.flatnonzero(self.marks[bucket] == mark)
                if len(found):
                    self.marks[bucket, found[0]] = 0
                    break
