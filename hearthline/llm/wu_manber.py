"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of integer symbols."""

from __future__ import annotations

import numpy as np

from hearthline.llm.batches import expand_ranges

MAX_BLOCK_SIZE = 3
SLOTS_PER_PATTERN = 16
# The text is split into lanes of this length, whose cursors all advance in one vectorised step.
LANE_SYMBOLS = 256
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """A matcher holding the shift table and suffix-hash buckets for ``patterns``, one pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        num_patterns, self.length = patterns.shape
        self.block = min(MAX_BLOCK_SIZE, (self.length + 1) // 2)
        self.slot_bits = max(16, (SLOTS_PER_PATTERN * num_patterns).bit_length())

        # A block that occurs in no pattern gets the maximum shift. Otherwise, its shift is its
        # minimum distance from the end of any pattern.
        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            1 << self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        symbols = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length - 1
        for distance in reversed(range(max_shift)):
            self.shifts[self._block_hash(symbols, ends - distance)] = distance

        keys = self._bucket_key(symbols, ends)
        self.bucketed = np.argsort(keys).astype(np.int32)
        self.bucket_keys = keys[self.bucketed]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping ones."""
        ends = self._possible_ends(text)
        keys = self._bucket_key(text, ends)
        candidate_indices, bucket_entries = expand_ranges(
            np.searchsorted(self.bucket_keys, keys, "left"),
            np.searchsorted(self.bucket_keys, keys, "right"),
        )
        starts = ends[candidate_indices] - self.length + 1
        pattern_ids = self.bucketed[bucket_entries]
        for offset in range(self.length):
            is_match = text[starts + offset] == self.patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table does not rule out."""
        cursors = np.arange(self.length - 1, len(text), LANE_SYMBOLS)
        stops = np.minimum(cursors + LANE_SYMBOLS, len(text))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hash(text, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(ends)

    def _block_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint64)
            ) * HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.slot_bits)).astype(np.int64)

    def _bucket_key(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix block hash and sort by prefix block hash within a bucket."""
        prefix_hash = self._block_hash(symbols, ends - self.length + self.block)
        return self._block_hash(symbols, ends) << self.slot_bits | prefix_hash
