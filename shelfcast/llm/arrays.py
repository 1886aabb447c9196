"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    keep_mask = is_run_start(values)
    keep_mask[offsets[offsets < len(values)]] = True
    indices = np.flatnonzero(keep_mask)
    return values[indices], np.searchsorted(indices, offsets)
