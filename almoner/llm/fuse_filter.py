"""Static membership filter for 64-bit keys at just over a byte per key (Graf and Lemire, "Binary Fuse Filters", 2022)."""

import math
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from almoner.llm.arrays import mix64, range_partition_ids

# Peeling occasionally fails. Retry with a new seed, adding a segment each time this many seeds have failed.
_SEEDS_PER_SIZE = 4


@dataclass(frozen=True)
class FuseFilter:
    """Binary fuse filter. Each key maps to three slots in consecutive segments whose bytes XOR to its fingerprint.

    There are no false negatives, and the false positive rate is 1/256.
    """

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        # Segment length and slots per key follow the paper's formulas for a 3-wise filter.
        segment_length = 1 << min(18, int(log_size / math.log(3.33) + 2.25))
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_segments = max(3, math.ceil(len(keys) * slots_per_key / segment_length))
        for seed in count():
            slots = np.zeros(
                (num_segments + seed // _SEEDS_PER_SIZE) * segment_length, np.uint8
            )
            if fuse_filter := cls(seed, segment_length, slots)._solved_for(keys):
                return fuse_filter

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return True for each key that may be in the set and False for each key that is definitely absent."""
        slot_indices, fingerprints = self._hashed(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _hashed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys + np.uint64(self.seed))
        first = range_partition_ids(hashes, len(self.slots) - 2 * self.segment_length)
        rehashed = mix64(hashes).view(np.int64)
        second = (first + self.segment_length) ^ (rehashed & (self.segment_length - 1))
        third = (first + 2 * self.segment_length) ^ (
            (rehashed >> 32) & (self.segment_length - 1)
        )
        return np.stack([first, second, third], axis=1), hashes.astype(np.uint8)

    def _solved_for(self, keys: np.ndarray) -> "FuseFilter | None":
        """Peel keys from singleton slots in rounds, then assign those slots in reverse. Return None on failure."""
        slot_indices, fingerprints = self._hashed(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        # Once a slot has a single key left, its sum of key indices is that key's index.
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.repeat(np.arange(len(keys)), 3)
        )

        rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_idx = np.unique(key_index_sums[singletons], return_index=True)
            rounds.append((peeled, singletons[first_idx]))
            affected_slots = slot_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.repeat(peeled, 3))
            singletons = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return None

        slots = np.zeros_like(self.slots)
        for peeled, assigned_slots in reversed(rounds):
            slots[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                slots[slot_indices[peeled]], axis=1
            )
        return replace(self, slots=slots)
