"""Level-wise, histogram-based tree growth for gradient boosting.

``tally`` computes histograms for each block of rows, Spark sums them, and ``deepen`` turns the totals
into splits. Bin indices are global across all features. Residuals are accumulated as integers, so
the totals do not depend on row partitioning or merge order.

Nodes are stored tree by tree, each tree in level order, so the non-root nodes are the children of
the split nodes, in pairs and in the same order as their parents.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.models.subtrees import NODE

MIN_LEAF_ROWS = 20
# Histograms are accumulated in chunks of this many values so that each chunk fits in the CPU cache.
PIECE_VALUES = 2**15
# Features with few bins are bundled. A bundle has at most MAX_BUNDLE_CELLS cells, and at most one per ROWS_PER_CELL rows.
MAX_BUNDLE_CELLS = 2048
ROWS_PER_CELL = 256
# An open leaf can still be split. A split's priority is the minimum gain on its path from the root.
GROWING = np.dtype(
    [*NODE.descr, ("tree", "<i4"), ("depth", "<i4"), ("open", "?"), ("priority", "<f8")]
)


class TreeParams(NamedTuple):
    """Hyperparameters for a single tree."""

    learning_rate: float
    max_depth: int
    max_leaves: int
    penalty: float

    def step(self, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Compute leaf values from row counts and residual sums, rounded to integers."""
        return np.rint(self.learning_rate * sums / np.maximum(rows + self.penalty, 1))


def new_tree(tree_id: int) -> np.ndarray:
    """Create a tree with a single open leaf."""
    tree = np.zeros(1, GROWING)
    tree["root"], tree["open"], tree["tree"], tree["priority"] = (
        True,
        True,
        tree_id,
        np.inf,
    )
    return tree


def group_rows_by_leaf(
    nodes: np.ndarray, root: int, columns: np.ndarray, row_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf of one tree with the indices of the rows in ``row_mask`` that reach it.

    These trees are small, so vectorized column comparisons are faster than traversing the tree for each row.
    """
    child, feature, threshold = (
        nodes[name].astype(int).tolist() for name in ("child", "feature", "threshold")
    )
    stack = [(root, row_mask)]
    while stack:
        node, in_node = stack.pop()
        if child[node]:
            is_right = in_node & (columns[feature[node]] > threshold[node])
            stack += [
                (node + child[node] + 1, is_right),
                (node + child[node], in_node ^ is_right),
            ]
        else:
            yield node, np.flatnonzero(in_node)


def predict_tree(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return one tree's prediction per row. Evaluated bottom-up: each split selects between its children's leaf indices."""
    child = tree["child"].tolist()
    feature = tree["feature"].tolist()
    threshold = tree["threshold"].astype(columns.dtype)
    leaf_indices = dict(
        enumerate(np.arange(len(tree), dtype=np.min_scalar_type(len(tree))))
    )
    for node in np.flatnonzero(child)[::-1].tolist():
        left = leaf_indices.pop(node + child[node])
        right = leaf_indices.pop(node + child[node] + 1)
        is_right = (columns[feature[node]] > threshold[node]).view(np.uint8)
        leaf_indices[node] = left ^ ((left ^ right) * is_right)
    return np.broadcast_to(tree["value"].take(leaf_indices[0]), columns.shape[1])


def _histogram(
    bins: np.ndarray, residuals: np.ndarray, places: np.ndarray, bin_count: int
) -> np.ndarray:
    """Return per-bin row counts and residual sums for row indices ``places``. Complex numbers add both in one pass."""
    totals = np.zeros(bin_count, complex)
    chunk_size = max(1, PIECE_VALUES // bins.shape[1])
    for start in range(0, len(places), chunk_size):
        chunk = places[start : start + chunk_size]
        bin_indices = bins.take(chunk, axis=0).ravel().astype(np.intp)
        np.add.at(
            totals, bin_indices, (residuals.take(chunk) + 1j).repeat(bins.shape[1])
        )
    return np.array([totals.imag, totals.real])


def tally(
    nodes: np.ndarray,
    bins: np.ndarray,
    columns: np.ndarray,
    residuals: np.ndarray,
    train_mask: np.ndarray,
    bin_count: int,
) -> list[np.ndarray]:
    """Return training row counts and residual sums per leaf, then per open leaf and bin.

    Each tree uses the residuals left by the earlier trees.
    """
    totals = np.zeros((2, len(nodes)), np.int64)
    histograms = np.zeros((2, nodes["open"].sum(), bin_count), np.int64)
    current_residuals = residuals.astype(float)
    histogram_index = nodes["open"].cumsum() - 1
    for root in np.flatnonzero(nodes["root"]):
        for leaf, row_indices in group_rows_by_leaf(nodes, root, columns, train_mask):
            totals[:, leaf] = (
                len(row_indices),
                current_residuals.take(row_indices).sum(),
            )
            if nodes["open"][leaf]:
                histograms[:, histogram_index[leaf]] = _histogram(
                    bins, current_residuals, row_indices, bin_count
                )
            if nodes["tree"][leaf] != nodes["tree"][-1]:
                current_residuals[row_indices] -= nodes["value"][leaf]
    return [*totals, *histograms]


def _find_best_splits(
    totals: np.ndarray, histograms: np.ndarray, bin_features: np.ndarray, penalty: float
) -> tuple:
    """Return each leaf's best threshold (the last bin on the left), its gain, and both children's row counts and sums."""
    left = histograms.cumsum(axis=2) - totals[:, :, None] * bin_features
    right = totals[:, :, None] - left

    def score_node(stats: np.ndarray) -> np.ndarray:
        return np.square(stats[1]) / np.maximum(stats[0] + penalty, 1)

    scores = (score_node(left) + score_node(right)) * (
        np.minimum(left[0], right[0]) >= MIN_LEAF_ROWS
    )
    leaves = np.arange(len(scores))
    thresholds = scores.argmax(axis=1)
    return (
        thresholds,
        scores[leaves, thresholds] - score_node(totals),
        np.stack([left[:, leaves, thresholds], right[:, leaves, thresholds]], axis=2),
    )


def _keep_best_splits(nodes: np.ndarray, max_leaves: int) -> np.ndarray:
    """Prune each tree to the splits that best-first growth would make, and recompute the child offsets."""
    split_indices = np.flatnonzero(nodes["child"])
    tree_ids = nodes["tree"][split_indices]
    keep_mask = np.empty(len(split_indices), bool)
    rank_in_tree = np.arange(len(split_indices)) - tree_ids.searchsorted(tree_ids)
    keep_mask[np.lexsort((-nodes["priority"][split_indices], tree_ids))] = (
        rank_in_tree < max_leaves - 1
    )
    nodes["child"][split_indices] = keep_mask
    (
        nodes["feature"][split_indices[~keep_mask]],
        nodes["threshold"][split_indices[~keep_mask]],
    ) = (0, 0)
    nodes = np.delete(nodes, np.flatnonzero(~nodes["root"])[~keep_mask.repeat(2)])
    split_indices = np.flatnonzero(nodes["child"])
    nodes["child"][split_indices] = np.flatnonzero(~nodes["root"])[::2] - split_indices
    return nodes


def deepen(
    nodes: np.ndarray,
    tallies: list[np.ndarray],
    bin_features: np.ndarray,
    shape: TreeParams,
) -> tuple:
    """Update all leaf values and split the open leaves. Return the trees with no open leaves and the others' nodes."""
    nodes, is_leaf, open_leaves = (
        nodes.copy(),
        nodes["child"] == 0,
        np.flatnonzero(nodes["open"]),
    )
    totals = np.array(tallies[:2], float)
    histograms = np.array(tallies[2:], float).reshape(2, -1, len(bin_features))
    nodes["value"][is_leaf], nodes["open"] = shape.step(*totals[:, is_leaf]), False
    thresholds, gains, child_stats = _find_best_splits(
        totals[:, open_leaves], histograms, bin_features, shape.penalty
    )
    split_indices = open_leaves[gains > 0]
    thresholds = thresholds[gains > 0]
    child_stats = child_stats[:, gains > 0].reshape(2, -1)
    nodes["priority"][split_indices] = np.minimum(
        nodes["priority"][split_indices], gains[gains > 0]
    )
    children = nodes.take(split_indices.repeat(2))
    children["root"], children["depth"], children["value"] = (
        False,
        children["depth"] + 1,
        shape.step(*child_stats),
    )
    children["open"] = (child_stats[0] >= 2 * MIN_LEAF_ROWS) & (
        children["depth"] < shape.max_depth
    )
    (
        nodes["feature"][split_indices],
        nodes["threshold"][split_indices],
        nodes["child"][split_indices],
    ) = (bin_features[thresholds], thresholds, 1)

    in_active_tree = (nodes["tree"][:, None] == nodes["tree"][open_leaves]).any(axis=1)
    active_nodes = np.concatenate(
        [nodes.compress(in_active_tree), children], dtype=GROWING
    )
    active_nodes = _keep_best_splits(
        active_nodes.take(active_nodes["tree"].argsort(kind="stable")), shape.max_leaves
    )
    return finalize_trees(nodes.compress(~in_active_tree)), active_nodes


def split_by_tree(nodes: np.ndarray) -> list[np.ndarray]:
    """Split the nodes into one array per tree."""
    return np.split(nodes, np.flatnonzero(nodes["root"]))[1:]


def finalize_trees(nodes: np.ndarray) -> list[np.ndarray]:
    """Drop the training-only fields from finished trees and return one array per tree."""
    final_nodes = nodes[list(NODE.names)].astype(NODE)
    # A tree with no splits contributes nothing to the prediction.
    final_nodes["value"][final_nodes["root"]] = 0
    return split_by_tree(final_nodes)


class _FeatureBundles:
    """Binned rows with several features bundled into each column, using one cell per combination of their bins.

    Fewer columns make histograms faster to build, and a bin's totals are exactly the sum of its cells.
    """

    def __init__(self, columns: np.ndarray, bin_features: np.ndarray):
        _, first_bins, bin_counts = np.unique(
            bin_features, return_index=True, return_counts=True
        )
        bundles = []
        max_cells = min(MAX_BUNDLE_CELLS, columns.shape[1] // ROWS_PER_CELL)
        for feature in bin_counts.argsort(kind="stable"):
            if (
                not bundles
                or math.prod(bin_counts[bundles[-1]]) * bin_counts[feature] > max_cells
            ):
                bundles.append([])
            bundles[-1].append(feature)
        cells, bin_cell_pairs, self.cell_count = [], [], 0
        for bundle in bundles:
            bin_offsets, dims = first_bins[bundle, None], tuple(bin_counts[bundle])
            cell_ids = self.cell_count + np.arange(math.prod(dims))
            cells.append(
                self.cell_count
                + np.ravel_multi_index(columns[bundle] - bin_offsets, dims)
            )
            bin_cell_pairs += [
                np.array([bins, cell_ids])
                for bins in bin_offsets + np.indices(dims).reshape(len(bundle), -1)
            ]
            self.cell_count += len(cell_ids)
        self.cells = np.stack(
            cells, axis=1, dtype=np.min_scalar_type(self.cell_count), casting="unsafe"
        )
        bins, cells = np.hstack(bin_cell_pairs)
        self.by_bin = cells[bins.argsort()]
        self.starts = np.sort(bins).searchsorted(np.arange(len(bin_features)))

    def histogram(self, residuals: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return per-bin row counts and residual sums for row indices ``places``."""
        cell_histogram = _histogram(self.cells, residuals, places, self.cell_count)
        return np.add.reduceat(
            cell_histogram.take(self.by_bin, axis=1), self.starts, axis=1
        )


def _split_best_first(
    rows: _FeatureBundles,
    columns: np.ndarray,
    residuals: np.ndarray,
    root: tuple,
    bin_features: np.ndarray,
    shape: TreeParams,
) -> tuple[dict, dict]:
    """Grow one tree best-first and return its splits and leaves, both keyed by node ID.

    A split holds its threshold (the last bin on the left) and two child values; a leaf holds its row indices
    and histogram. Node ``n`` has children ``2n`` and ``2n + 1``, so the IDs sort in level order.
    Only the smaller child's histogram is built from rows; its sibling's is derived by subtraction from the parent's.
    """
    splits, leaves, heap = {}, {1: root}, []

    def push_best_splits(
        node_ids: list[int], totals: np.ndarray, histograms: np.ndarray, priority: float
    ) -> None:
        thresholds, gains, child_stats = _find_best_splits(
            totals, histograms, bin_features, shape.penalty
        )
        for i, (node_id, gain) in enumerate(zip(node_ids, gains.tolist())):
            if gain > 0:
                heapq.heappush(
                    heap,
                    (
                        -min(priority, gain),
                        node_id,
                        int(thresholds[i]),
                        child_stats[:, i],
                    ),
                )

    push_best_splits(
        [1],
        root[1][:, bin_features == 0].sum(axis=1, keepdims=True),
        root[1][:, None],
        np.inf,
    )
    while heap and len(leaves) < shape.max_leaves:
        neg_priority, node_id, threshold, child_stats = heapq.heappop(heap)
        (row_indices, histogram), children = leaves.pop(node_id), [
            2 * node_id,
            2 * node_id + 1,
        ]
        splits[node_id] = threshold, shape.step(*child_stats)
        is_right = columns[bin_features[threshold]].take(row_indices) > threshold
        smaller_child = child_stats[0].argmin()
        child_rows, histograms = [
            row_indices.compress(~is_right),
            row_indices.compress(is_right),
        ], np.empty((2, *histogram.shape))
        histograms[:, smaller_child] = rows.histogram(
            residuals, child_rows[smaller_child]
        )
        histograms[:, 1 - smaller_child] = histogram - histograms[:, smaller_child]
        leaves.update(zip(children, zip(child_rows, histograms.swapaxes(0, 1))))
        if (
            node_id.bit_length() < shape.max_depth
            and child_stats[0].max() >= 2 * MIN_LEAF_ROWS
        ):
            push_best_splits(children, child_stats, histograms, -neg_priority)
    return splits, leaves


def grow_trees(
    bins: np.ndarray, residuals: np.ndarray, bin_features: np.ndarray, shape: TreeParams
) -> Iterator[np.ndarray]:
    """Yield the same sequence of trees as ``tally`` and ``deepen``, for training data that is all in memory."""
    columns = np.ascontiguousarray(bins.T)
    residuals = residuals.astype(float)
    all_indices = np.arange(len(bins))
    bundles = _FeatureBundles(columns, bin_features)
    root_histogram = bundles.histogram(residuals, all_indices)
    while True:
        splits, leaves = _split_best_first(
            bundles,
            columns,
            residuals,
            (all_indices, root_histogram),
            bin_features,
            shape,
        )
        index_by_id = {
            node_id: index for index, node_id in enumerate(sorted([*splits, *leaves]))
        }
        nodes = np.zeros(len(index_by_id), NODE)
        nodes["root"][0] = True
        for node_id, (threshold, values) in splits.items():
            parent = index_by_id[node_id]
            left = index_by_id[2 * node_id]
            (
                nodes["feature"][parent],
                nodes["threshold"][parent],
                nodes["child"][parent],
            ) = (bin_features[threshold], threshold, left - parent)
            nodes["value"][left : left + 2] = values
        for node_id, (row_indices, histogram) in leaves.items():
            value = nodes["value"][index_by_id[node_id]]
            np.subtract.at(residuals, row_indices, value)
            root_histogram[1] -= value * histogram[0]
        yield nodes
