"""Grow the lower levels of bootstrapped trees from a bounded set of binned rows within a single task.

Splitting is vectorized over all nodes of a level, across trees: large nodes use histograms and small nodes
use sorting. The bootstrap samples are stored in one array in which each node owns a contiguous run of rows.
Rows are reordered together with their bins, so each node reads only contiguous memory.

Bootstrap weights come from a hash of the row ID and tree ID, and a node's features are sampled using
a hash of its ``key``, which identifies its path from the root. Sampling is thus deterministic across tasks.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.functions.hashing import mix64
from shelfcast.operators.splitting import SEED

# ``child`` is the offset to the left child, or 0 for a leaf. The right child immediately follows the left.
NODE = np.dtype(
    [
        ("root", "?"),
        ("feature", "<i4"),
        ("child", "<i4"),
        ("threshold", "<f8"),
        ("value", "<f8"),
    ]
)
# Memory budget for a batch of trees grown together; each tree needs its own copy of the rows.
BATCH_BYTES = 16 * 2**20
# Process each level in chunks of about this many split candidates, so the arrays stay in the CPU cache.
PIECE_CANDIDATES = 64_000
# Build a large node's histograms in chunks of this size, so each chunk stays in the CPU cache across features.
TALLY_BYTES = 2**19
# Minimum node size at which building a histogram is cheaper than sorting.
HISTOGRAM_ROWS = 256
# Minimum column count at which row-by-row addition is faster than a per-column cumulative sum.
MANY_COLUMNS = 300
BIN_BITS = 8
# Added to each row's integer weight, so the fractional part of a weight sum encodes the row count.
ROW_MARK = 2.0**-26
AMOUNT_BYTES = np.dtype(complex).itemsize
# The Poisson(1) CDF, scaled to thresholds for a 64-bit hash.
POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(15)]) * 2**64
).astype(np.uint64)


class GrowthParams(NamedTuple):
    """Tree hyperparameters: features sampled per split, minimum rows per leaf, and maximum depth."""

    tries: int
    min_leaf: int
    max_depth: int | None

    def most_leaves(self, rows: int) -> int:
        """Return the maximum number of leaves in a tree trained on this many rows."""
        max_leaves = max(1, rows // max(self.min_leaf, 1))
        return (
            max_leaves if self.max_depth is None else min(max_leaves, 2**self.max_depth)
        )


def bootstrap_counts(trees: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return how many times each row appears in each tree's bootstrap sample."""
    tree_seeds = mix64((trees + (SEED << 32)).astype(np.uint64))
    hashes = mix64(tree_seeds[:, None] + row_ids.astype(np.uint64))
    # Only the few rows sampled four or more times need a binary search.
    counts = sum((hashes > bound).view(np.uint8) for bound in POISSON_BOUNDS[:4])
    tail_indices = np.flatnonzero(counts == 4)
    counts.put(tail_indices, POISSON_BOUNDS.searchsorted(hashes.take(tail_indices)))
    return counts.astype(np.int64)


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the keys of each node's left and right children."""
    return mix64(mix64(keys)[:, None] + np.arange(2, dtype=np.uint64)).ravel()


def feature_order(keys: np.ndarray, num_features: int) -> np.ndarray:
    """Return a pseudorandom permutation of the feature indices for each node."""
    features = np.arange(num_features, dtype=np.uint64)
    index_mask = np.uint64(2 ** num_features.bit_length() - 1)
    # Store the feature index in the low bits of each hash, so a plain sort yields the permutation.
    hashes = mix64(mix64(keys)[:, None] + (features + SEED))
    hashes &= ~index_mask
    hashes |= features
    hashes.sort(axis=1)
    hashes &= index_mask
    return hashes.view(np.int64)


def compute_split_gains(
    left_label_sum, left_weight, node_weight, mean, is_valid
) -> np.ndarray:
    """Return each split's squared-error reduction per unit of node weight, or 0 for invalid splits."""
    gains = left_weight * mean
    denominator = np.subtract(node_weight, left_weight, dtype=float)
    gains -= left_label_sum
    gains *= gains
    denominator *= left_weight
    gains /= np.maximum(denominator, 1, out=denominator)
    gains *= is_valid
    return gains


def _pack_rows(bins: np.ndarray) -> np.ndarray:
    """Pack each row into complex values: one slot reserved for its statistics, followed by its bins as bytes.

    The slot holds the row's weight (real) and weighted label (imaginary), so one addition sums both. Sums are exact.
    """
    rows = np.zeros((len(bins), 1 + math.ceil(bins.shape[1] / AMOUNT_BYTES)), complex)
    _unpack_bins(rows)[:, : bins.shape[1]] = bins
    return rows


def _unpack_bins(rows: np.ndarray) -> np.ndarray:
    return rows.view(np.uint8)[:, AMOUNT_BYTES:]


class _Runs(NamedTuple):
    """Nodes in descending size order, with their row ranges, total weights, mean labels and sampled features.

    A feature with no valid split in a node has none in its descendants either, so its ``alive`` flag is cleared.
    """

    start: np.ndarray
    size: np.ndarray
    mass: np.ndarray
    mean: np.ndarray
    features: np.ndarray
    alive: np.ndarray

    def pieces(self, chunk_size: int) -> Iterator["_Runs"]:
        """Yield chunks of consecutive nodes with about ``chunk_size`` split points, never mixing large and small."""
        begin, num_large = 0, np.count_nonzero(self.size >= HISTOGRAM_ROWS)
        while begin < len(self.size):
            if begin < num_large:
                end = min(begin + math.ceil(chunk_size / 2**BIN_BITS), num_large)
            else:
                end = begin + math.ceil(chunk_size / self.size[begin])
            yield _Runs(*(values[begin:end] for values in self))
            begin = end


def _sample_features(rows, start, size, key, num_features, tries) -> np.ndarray:
    """Sample ``tries`` features per node. If all are constant in a node, swap in the next non-constant feature."""
    shuffled = feature_order(key, num_features)
    row_bytes = rows.view(np.uint8)
    # For most nodes, comparing the first and last rows is enough to show that a sampled feature varies.
    offsets = shuffled.T[:tries].copy() + (start * row_bytes.shape[1] + AMOUNT_BYTES)
    maybe_constant = np.flatnonzero(
        (
            row_bytes.take(offsets)
            == row_bytes.take(offsets + (size - 1) * row_bytes.shape[1])
        ).all(axis=0)
    )
    if tries < num_features and len(maybe_constant):
        size = size[maybe_constant]
        run_starts = size.cumsum() - size
        node_rows = rows.take(
            (start[maybe_constant] - run_starts).repeat(size) + np.arange(size.sum()),
            axis=0,
        )
        words = _unpack_bins(node_rows).view(np.uint64)
        is_varying = (
            np.bitwise_or.reduceat(words, run_starts)
            ^ np.bitwise_and.reduceat(words, run_starts)
        ).view(np.uint8) > 0
        first_varying = np.take_along_axis(
            is_varying, shuffled[maybe_constant], axis=1
        ).argmax(axis=1)
        fallback_nodes = maybe_constant[first_varying >= tries]
        shuffled[fallback_nodes, 0] = shuffled[
            fallback_nodes, first_varying[first_varying >= tries]
        ]
    return shuffled[:, :tries].copy()


def _find_splits_by_histogram(rows: np.ndarray, runs: _Runs, min_leaf: int) -> tuple:
    """Return each node's best split: feature, threshold, gain, and the left child's row count and sums.

    Also returns the mask of features that remain splittable, and each node's row indices, left child first.
    """
    histograms = np.zeros((*runs.features.shape, 2**BIN_BITS), complex)
    bins = _unpack_bins(rows)
    row_ranges = list(zip(runs.start.tolist(), (runs.start + runs.size).tolist()))
    chunk_size = math.ceil(TALLY_BYTES / rows.strides[0])
    for (start, end), features, is_splittable, node_histograms in zip(
        row_ranges, runs.features.tolist(), runs.alive.tolist(), histograms
    ):
        for offset in range(start, end, chunk_size):
            chunk = slice(offset, min(offset + chunk_size, end))
            row_stats = rows[chunk, 0]
            for rank, feature in itertools.compress(enumerate(features), is_splittable):
                np.add.at(
                    node_histograms[rank],
                    bins[chunk, feature].astype(np.intp),
                    row_stats,
                )
    left_sums = histograms.cumsum(axis=2, out=histograms)
    left_weight = np.floor(left_sums.real)
    scaled_counts = left_sums.real - left_weight
    size, node_weight, mean = (
        values[:, None, None] for values in (runs.size, runs.mass, runs.mean)
    )
    is_valid = (scaled_counts >= min_leaf * ROW_MARK) & (
        scaled_counts <= (size - min_leaf) * ROW_MARK
    )
    gains = compute_split_gains(
        left_sums.imag, left_weight, node_weight, mean, is_valid
    )
    nodes = np.arange(len(row_ranges))
    best_rank, split_bin = np.divmod(
        gains.reshape(len(nodes), -1).argmax(axis=1), 2**BIN_BITS
    )
    best = (nodes, best_rank, split_bin)
    feature = runs.features[nodes, best_rank]
    child_indices = []
    next_bin = (scaled_counts[nodes, best_rank] > scaled_counts[best][:, None]).argmax(
        axis=1
    )
    for (start, end), column, last_left_bin in zip(
        row_ranges, feature.tolist(), split_bin.tolist()
    ):
        is_left = bins[start:end, column] <= last_left_bin
        child_indices += is_left.nonzero() + (~is_left).nonzero()
    left_size = (scaled_counts[best] / ROW_MARK).astype(np.intp)
    row_order = np.concatenate(child_indices) + runs.start.repeat(runs.size)
    return (
        feature,
        (split_bin + next_bin) / 2,
        gains[best],
        left_size,
        left_sums[best],
        is_valid.any(axis=2),
        row_order,
    )


def _sort_columns(
    rows: np.ndarray, start: np.ndarray, size: np.ndarray, feature: np.ndarray
) -> tuple:
    """Return the sorted bins and their original positions in the run, with one column per (run, feature) pair.

    Many short sorts on narrow keys are several times faster than one long sort.
    """
    max_size = int(size.max())
    row_bytes = rows.view(np.uint8)
    position = np.arange(max_size)[:, None]
    position_bits = (max_size - 1).bit_length()
    key_dtype = np.min_scalar_type(2 ** (BIN_BITS + position_bits) - 1)
    keys = row_bytes.take(
        position * row_bytes.shape[1]
        + (start * row_bytes.shape[1] + AMOUNT_BYTES + feature),
        mode="clip",
    )
    # Pad shorter runs with the highest bin, so the padding sorts after their real rows.
    keys[size.min() :] |= (position[size.min() :] >= size) * np.uint8(2**BIN_BITS - 1)
    keys = keys.astype(key_dtype)
    keys <<= position_bits
    keys |= position.astype(key_dtype)
    keys.sort(axis=0)
    return keys >> position_bits, keys & 2**position_bits - 1


def _cumsum_in_place(columns: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum of each column in place."""
    if columns.shape[1] < MANY_COLUMNS:
        return columns.cumsum(axis=0, out=columns)
    for previous_row, row in itertools.pairwise(columns):
        row += previous_row
    return columns


def _find_splits_by_sorting(rows: np.ndarray, runs: _Runs, min_leaf: int) -> tuple:
    """Return the same outputs as ``_find_splits_by_histogram``, at a cost independent of the number of bins."""
    is_splittable, (num_nodes, tries) = runs.alive.copy(), runs.alive.shape
    # Every node needs at least one candidate column to report as its best.
    is_splittable[:, 0] |= ~is_splittable.any(axis=1)
    pairs = np.flatnonzero(is_splittable)
    node = pairs // tries
    start = runs.start.take(node)
    size = runs.size.take(node)
    bins, sort_order = _sort_columns(rows, start, size, runs.features.take(pairs))
    offsets = sort_order[:-min_leaf] + start
    offsets *= rows.shape[1]
    split_range = slice(min_leaf - 1, len(bins) - min_leaf)
    position = np.arange(len(bins), dtype=bins.dtype)
    # Clip out-of-range padding to the last row's statistics, since its bin bytes may not decode to a finite number.
    row_stats = rows.ravel()[: 1 - rows.shape[1]].take(offsets, mode="clip")
    left_sums = _cumsum_in_place(row_stats)[split_range]
    lower_bins = bins[split_range]
    upper_bins = bins[1:][split_range]
    is_valid = (lower_bins != upper_bins) & (
        position[split_range, None] < (size - min_leaf).astype(bins.dtype)
    )
    gains = compute_split_gains(
        left_sums.imag,
        np.floor(left_sums.real),
        runs.mass.take(node),
        runs.mean.take(node),
        is_valid,
    )
    feature_gains = np.full(is_splittable.shape, -1.0)
    feature_gains.put(pairs, gains.max(axis=0))
    is_splittable.put(pairs, is_valid.any(axis=0))
    # Break ties by taking the first split, ordered by sampled feature and then by position.
    best_pair = feature_gains.argmax(axis=1) + np.arange(num_nodes) * tries
    column = pairs.searchsorted(best_pair)
    split_index = gains.T[column].argmax(axis=1)
    best = (split_index, column)
    row_order = (sort_order.T[column] + runs.start[:, None])[
        position < runs.size[:, None]
    ]
    threshold = (lower_bins[best] + upper_bins[best]) / 2
    return (
        runs.features.take(best_pair),
        threshold,
        gains[best],
        split_index + min_leaf,
        left_sums[best],
        is_splittable,
        row_order,
    )


def _find_best_splits(
    rows, start, size, node_weight, mean, key, is_splittable, growth_params
) -> tuple:
    """Find the best split for each open node of a level, largest first. ``is_splittable`` covers all features."""
    num_features = is_splittable.shape[1]
    chunk_size = math.ceil(PIECE_CANDIDATES / num_features)
    chunks = [
        slice(offset, offset + chunk_size) for offset in range(0, len(size), chunk_size)
    ]
    features = np.vstack(
        [
            _sample_features(
                rows,
                start[chunk],
                size[chunk],
                key[chunk],
                num_features,
                growth_params.tries,
            )
            for chunk in chunks
        ]
    )
    sampled_indices = features + np.arange(len(size))[:, None] * num_features
    runs = _Runs(
        start, size, node_weight, mean, features, is_splittable.take(sampled_indices)
    )
    chunk_results = (
        (
            _find_splits_by_histogram
            if chunk.size[0] >= HISTOGRAM_ROWS
            else _find_splits_by_sorting
        )(rows, chunk, max(growth_params.min_leaf, 1))
        for chunk in runs.pieces(math.ceil(PIECE_CANDIDATES / growth_params.tries))
    )
    *splits, still_splittable, row_order = map(np.concatenate, zip(*chunk_results))
    is_splittable.put(sampled_indices, still_splittable)
    return *splits, is_splittable, row_order


def _grow_batch(
    packed_rows, num_features, y, sample_counts, key, growth_params, start_depth
) -> tuple[np.ndarray, np.ndarray]:
    is_sampled = sample_counts > 0
    tree_index = np.arange(len(sample_counts))
    sampled_indices, size = np.flatnonzero(is_sampled), is_sampled.sum(axis=1)
    row_index, row_weight, start = (
        sampled_indices - (tree_index * len(y)).repeat(size),
        sample_counts.take(sampled_indices),
        size.cumsum() - size,
    )
    rows = packed_rows.take(row_index, axis=0)
    rows[:, 0].real, rows[:, 0].imag = row_weight + ROW_MARK, row_weight * y.take(
        row_index
    )
    node_sums = np.add.reduceat(rows[:, 0], start)
    row_buffer = np.empty_like(rows)
    levels, feature_gains, is_splittable = (
        [],
        np.zeros((len(sample_counts), num_features)),
        np.ones((len(sample_counts), num_features), bool),
    )
    for depth in itertools.count(start_depth):
        level, node_weight = np.zeros(len(size), NODE), np.floor(node_sums.real)
        mean = node_sums.imag / node_weight
        level["root"], level["value"] = not levels, mean
        levels.append(level)
        open_nodes = np.flatnonzero(size >= max(2 * growth_params.min_leaf, 2))
        if depth == growth_params.max_depth or not len(open_nodes):
            break
        open_nodes = open_nodes.take(size.take(open_nodes).argsort()[::-1])
        node_arrays = (
            values.take(open_nodes, axis=0)
            for values in (start, size, node_weight, mean, key, is_splittable)
        )
        feature, threshold, gain, left_size, left_sums, is_splittable, row_order = (
            _find_best_splits(rows, *node_arrays, growth_params)
        )
        rows, row_buffer = (
            rows.take(row_order, axis=0, out=row_buffer[: len(row_order)], mode="clip"),
            rows,
        )
        accepted, start = np.flatnonzero(gain > 0), np.append(
            0, size.take(open_nodes).cumsum()
        )
        parents = open_nodes[accepted]
        left_size = left_size[accepted]
        left_sums = left_sums[accepted]
        level["feature"][parents], level["threshold"][parents] = (
            feature[accepted],
            threshold[accepted],
        )
        level["child"][parents] = len(level) - parents + 2 * np.arange(len(accepted))
        np.add.at(
            feature_gains.ravel(),
            tree_index[parents] * num_features + feature[accepted],
            gain[accepted] * node_weight[parents],
        )
        start = np.column_stack([start[accepted], start[accepted] + left_size]).ravel()
        size = np.column_stack([left_size, size[parents] - left_size]).ravel()
        node_sums = np.column_stack([left_sums, node_sums[parents] - left_sums]).ravel()
        tree_index, key, is_splittable = (
            tree_index[parents].repeat(2),
            child_keys(key[parents]),
            is_splittable.take(accepted.repeat(2), axis=0),
        )
    return np.concatenate(levels), feature_gains


def grow_subtrees(
    bins, y, sample_counts, keys, growth_params: GrowthParams, depth: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one squared-error subtree per row of ``sample_counts``, rooted at the given ``keys`` and ``depth``.

    Returns the nodes and each tree's error reduction per feature. A tree with an empty bootstrap sample uses all rows.
    """
    if len(y) * ROW_MARK >= 1:
        raise ValueError(
            f"One task cannot grow trees on {len(y)} rows; let it hold fewer than {int(1 / ROW_MARK)}"
        )
    packed_rows, num_features, sample_counts = (
        _pack_rows(bins),
        bins.shape[1],
        np.where(sample_counts.any(axis=1, keepdims=True), sample_counts, 1),
    )
    batch_size = max(1, BATCH_BYTES // packed_rows.nbytes)
    batches = [
        slice(offset, offset + batch_size) for offset in range(0, len(keys), batch_size)
    ]
    nodes, gains = zip(
        *(
            _grow_batch(
                packed_rows,
                num_features,
                y,
                sample_counts[batch],
                keys[batch],
                growth_params,
                depth,
            )
            for batch in batches
        )
    )
    return np.concatenate(nodes), np.concatenate(gains)


def leaves(nodes: np.ndarray, x: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the index of the leaf each row of ``x`` reaches, or of its node at ``depth``, with one row per tree."""
    feature = nodes["feature"].astype(np.intp)
    is_split = nodes["child"] > 0
    # Leaves point to themselves, so finished rows only need to be removed from the active set occasionally.
    left_child = np.arange(len(nodes)) + nodes["child"]
    threshold = np.where(is_split, nodes["threshold"], np.inf)
    roots = np.flatnonzero(nodes["root"])
    values = x.ravel()
    final_nodes = node = roots.repeat(len(x))
    active = np.arange(len(final_nodes))
    row_start = np.tile(np.arange(len(x)) * x.shape[1], len(roots))
    for _ in itertools.count() if depth is None else range(depth):
        is_internal = is_split.take(node)
        if 2 * np.count_nonzero(is_internal) <= len(node):
            final_nodes[active], remaining = node, np.flatnonzero(is_internal)
            active = active.take(remaining)
            row_start = row_start.take(remaining)
            node = node.take(remaining)
        if not len(node):
            break
        node = left_child.take(node) + (
            values.take(row_start + feature.take(node)) > threshold.take(node)
        )
    final_nodes[active] = node
    return final_nodes.reshape(len(roots), len(x))
