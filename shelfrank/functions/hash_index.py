"""Record lookup by 64-bit hash for executor-side code."""

from typing import NamedTuple

import numpy as np


class HashIndex(NamedTuple):
    """A lookup index over records sorted by ascending hash.

    Hashes are uniformly distributed, so the leading bits locate a record within a probe or two.

    Attributes:
        values: matrix with one column per hash.
        firsts: start offset of each slot, i.e. the number of hashes with smaller leading bits.
    """

    hashes: np.ndarray
    values: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, records: np.ndarray) -> "HashIndex":
        """Build an index from a matrix whose first row holds the hashes in ascending order."""
        records = np.ascontiguousarray(records)
        num_slots = 2 << (records.shape[1] // 2).bit_length()
        slot_sizes = np.bincount(
            _hash_to_slot(records[0], num_slots) + 1, minlength=num_slots + 1
        )
        return cls(records[0], records[1:], np.cumsum(slot_sizes[:-1], dtype=np.int32))

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``query_hashes`` that have a match, and the matching values."""
        if not len(self.hashes):
            return np.empty(0, np.int64), self.values
        clamped = np.minimum(query_hashes, self.hashes[-1])
        positions = self.firsts.take(_hash_to_slot(clamped, len(self.firsts))).astype(
            np.int64
        )
        pending = np.flatnonzero(self.hashes.take(positions) < clamped)
        while len(pending):
            positions[pending] += 1
            pending = pending.compress(
                self.hashes.take(positions[pending]) < clamped[pending]
            )
        matches = np.flatnonzero(self.hashes.take(positions) == query_hashes)
        return matches, self.values.take(positions[matches], axis=1)


def _hash_to_slot(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return (hashes >> 65 - num_slots.bit_length()) + num_slots // 2
