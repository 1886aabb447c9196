"""Wu-Manber multi-pattern search over word sequences, with words as the alphabet."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfcast.functions.hashing import mix64
from shelfcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_segment_ids,
)
from shelfcast.llm.words import ALPHANUMERIC, Words, hash_shingles

# Shift table slots per block. A low load factor keeps hash collisions from shortening many shifts.
SLOTS_PER_BLOCK = 8
# The scan is vectorized over many cursors, each covering its own lane of this many words.
LANE_WORDS = 128
_SEPARATORS_TO_SPACES = bytes(
    byte if byte_class else ord(" ") for byte, byte_class in enumerate(ALPHANUMERIC)
)


class ShiftTable:
    """The Wu-Manber SHIFT, HASH and PREFIX tables, built from the last ``span`` words of each pattern."""

    def __init__(
        self,
        hashes: np.ndarray,
        pattern_ids: np.ndarray,
        last_word_indices: np.ndarray,
        span: int,
    ):
        self.span = span
        self.block = min(3, (span + 1) // 2)
        max_shift = span - self.block + 1
        num_blocks = min(len(pattern_ids) * max_shift, len(hashes))
        self.slot_bits = max(16, (SLOTS_PER_BLOCK * num_blocks).bit_length())
        self.shifts = np.full(
            2**self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(hashes, last_word_indices - shift)] = shift
        keys = self._keys(hashes, last_word_indices)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = pattern_ids[order]

    def _block_hashes(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            sum(hashes[ends - offset] >> offset for offset in range(self.block))
        )

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._block_hashes(hashes, ends) >> (64 - self.slot_bits)).view(
            np.int64
        )

    def _keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build lookup keys from the suffix hash (the bucket) and the prefix hash (the sort order within it)."""
        prefix_hashes = self._block_hashes(hashes, ends - self.span + self.block)
        return self._block_hashes(hashes, ends) << 32 | prefix_hashes >> 32

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the word positions where the shift is zero. A match can only end at one of these."""
        cursors = np.arange(self.span - 1, len(hashes), LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(hashes))
        zero_shift_positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(hashes, cursors)]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(zero_shift_positions)

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate matches to verify, as pattern IDs and the position of each one's last word."""
        end_positions = self.stops(hashes)
        keys = self._keys(hashes, end_positions)
        starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - starts
        return self.patterns[concat_ranges(starts, counts)], np.repeat(
            end_positions, counts
        )


class WindowSearch:
    """A search index whose patterns are the distinct word windows (n-grams) of the given items.

    A single short pattern would cap every shift, so patterns are bucketed by log2 length, one table per bucket.
    """

    def __init__(self, items: pa.Array, window_size: int):
        words = Words.split(items, ALPHANUMERIC)
        hashes = words.hashes()
        window_hashes, bounds = hash_shingles(hashes, words.bounds, window_size)
        item_ids = offsets_to_segment_ids(bounds)
        _, unique_indices, counts = np.unique(
            window_hashes, return_index=True, return_counts=True
        )
        self._items = item_ids[np.argsort(window_hashes)].astype(np.int32)
        self._item_bounds = lengths_to_offsets(counts)

        first = concat_ranges(words.bounds[:-1], np.diff(bounds))[unique_indices]
        self._lengths = np.minimum(words.counts, window_size)[
            item_ids[unique_indices]
        ].astype(np.int32)
        last = first + self._lengths - 1
        self._data = words.data
        self._extents = np.column_stack([words.starts[first], words.ends[last]]).astype(
            np.uint32
        )

        self.tables = []
        length_buckets = np.log2(self._lengths).astype(int)
        for bucket in np.unique(length_buckets):
            pattern_ids = np.flatnonzero(length_buckets == bucket).astype(np.int32)
            self.tables.append(
                ShiftTable(
                    hashes,
                    pattern_ids,
                    last[pattern_ids],
                    int(self._lengths[pattern_ids].min()),
                )
            )

    def occurrences(self, words: Words) -> np.ndarray:
        """Return all matches as (start word, exclusive end word, pattern ID) rows, sorted by start word.

        Matches never cross text boundaries.
        """
        hashes = words.hashes()
        matches = [np.empty((0, 3), np.int64)]
        for table in self.tables:
            pattern_ids, last = table.candidates(hashes)
            first = last - self._lengths[pattern_ids] + 1
            candidates = np.column_stack([first, last + 1, pattern_ids])[
                first >= words.bounds[words.text_of(last)]
            ]
            actual = _extract_words(
                words.data,
                np.column_stack(
                    [words.starts[candidates[:, 0]], words.ends[candidates[:, 1] - 1]]
                ),
            )
            expected = _extract_words(self._data, self._extents[candidates[:, 2]])
            matches.append(
                candidates[
                    np.fromiter(
                        (a == b for a, b in zip(actual, expected, strict=True)), bool
                    )
                ]
            )
        matches = np.concatenate(matches)
        return matches[np.argsort(matches[:, 0])]

    def items_with(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain any of the given patterns."""
        pattern_ids = np.unique(pattern_ids)
        starts = self._item_bounds[pattern_ids]
        return np.unique(
            self._items[
                concat_ranges(starts, self._item_bounds[pattern_ids + 1] - starts)
            ]
        )


def _extract_words(data: bytes, byte_ranges: np.ndarray) -> Iterator[list[bytes]]:
    """Yield the list of words in each (start, end) byte range."""
    return (
        data[start:end].translate(_SEPARATORS_TO_SPACES).split()
        for start, end in byte_ranges.tolist()
    )
