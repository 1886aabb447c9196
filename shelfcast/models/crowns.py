"""Distributed training of top trees: the upper nodes of deep trees, which have too many rows for one task.

These oversized nodes (flagged ``crowded``) are split using histograms that Spark aggregates over all their rows,
with the same split criterion and random draws as local training. Each leaf of a top tree is either a subtree for
a task to finish or an oversized node that cannot be split. A top tree has about four nodes per task's worth of rows.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from shelfcast.models import subtrees
from shelfcast.models.binned import MAX_BINS, BinnedRows, LabelScale, max_rows_per_task
from shelfcast.models.examples import FOLD, LABEL
from shelfcast.models.subtrees import NODE, GrowthParams
from shelfcast.operators.blocks import reduce_and_finalize_by_key
from shelfcast.sources.tables import ROW_ID

# A top tree is shared by ``trees`` consecutive trees starting at ``tree``. Only an unsplit root can have several.
TOP_TREE_NODE = np.dtype(
    [
        *NODE.descr,
        ("tree", "i4"),
        ("trees", "i4"),
        ("key", "u8"),
        ("depth", "i4"),
        ("crowded", "?"),
        ("gain", "f8"),
    ]
)
# Top trees are grown in batches of this size, which caps the number of copies of a row in any shuffle.
TOP_TREES_PER_WAVE = 16
# Maximum number of (node, feature) histograms computed in one pass.
MAX_HISTOGRAMS = 4096


class Sample(NamedTuple):
    """The training set of one forest: all rows outside ``held_fold``, with labels quantized by ``scale``."""

    scale: LabelScale
    held_fold: int


def max_trees_in_memory(binned: BinnedRows) -> int:
    """Return the maximum number of trees a task may hold in memory at once for this dataset."""
    return max(
        1,
        max_rows_per_task(binned.blocks.sparkSession, len(binned.edges)) // binned.rows,
    )


def grow_top_trees(
    binned: BinnedRows,
    sample: Sample,
    num_trees: int,
    growth: GrowthParams,
    keeps_trees: bool = True,
) -> Iterator[np.ndarray]:
    """Grow the top trees in batches, yielding the nodes of each batch.

    If trees are not retained, any number of them can share an unsplit root. Retained trees share one only
    while their maximum total leaf count stays within the per-task row limit.
    """
    limit = max_rows_per_task(binned.blocks.sparkSession, len(binned.edges))
    trees_per_root = math.ceil(num_trees / TOP_TREES_PER_WAVE)
    if binned.rows > limit:
        trees_per_root = 1
    elif keeps_trees:
        trees_per_root = min(trees_per_root, limit // growth.most_leaves(binned.rows))
    roots = np.zeros(math.ceil(num_trees / trees_per_root), TOP_TREE_NODE)
    roots["root"], roots["tree"], roots["crowded"] = (
        True,
        range(0, num_trees, trees_per_root),
        binned.rows > limit,
    )
    roots["trees"], roots["key"] = (
        np.minimum(trees_per_root, num_trees - roots["tree"]),
        roots["tree"],
    )
    for start in range(0, len(roots), TOP_TREES_PER_WAVE):
        yield _split_oversized_nodes(
            roots[start : start + TOP_TREES_PER_WAVE], binned, sample, growth, limit
        )


def get_tree_ids(node: np.void) -> np.ndarray:
    """Return the IDs of the trees that share a node."""
    return node["tree"] + np.arange(node["trees"])


def split_into_tree_batches(node: np.void, batch_size: int) -> np.ndarray:
    """Return copies of a node that each cover at most ``batch_size`` of its trees."""
    offsets = np.arange(0, node["trees"], batch_size)
    copies = np.repeat(node, len(offsets))
    copies["tree"], copies["trees"] = node["tree"] + offsets, np.minimum(
        batch_size, node["trees"] - offsets
    )
    copies["key"] += offsets.astype(np.uint64)
    return copies


def group_rows_by_leaf(
    top_trees: np.ndarray, root: int, columns: np.ndarray, row_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route the given rows of the binned columns down one top tree, yielding (leaf ID, row indices) per leaf reached."""
    stack = [(root, row_indices)]
    while stack:
        node_id, indices = stack.pop()
        node = top_trees[node_id]
        if not len(indices):
            continue
        if node["child"]:
            is_right = columns[node["feature"]].take(indices) > int(node["threshold"])
            left_id = node_id + int(node["child"])
            stack += [
                (left_id + 1, indices.compress(is_right)),
                (left_id, indices.compress(~is_right)),
            ]
        else:
            yield node_id, indices


def _split_oversized_nodes(
    nodes: np.ndarray,
    binned: BinnedRows,
    sample: Sample,
    growth: GrowthParams,
    limit: int,
) -> np.ndarray:
    width, cursor = len(binned.edges), 0
    while len(
        open_ids := cursor
        + np.flatnonzero(nodes["crowded"][cursor:])[: max(1, MAX_HISTOGRAMS // width)]
    ):
        histograms_rdd = binned.arrays().flatMap(
            partial(
                _compute_histograms, nodes, set(open_ids.tolist()), sample, growth.tries
            )
        )
        histogram_bytes = (
            histograms_rdd.getNumPartitions()
            * len(open_ids)
            * np.zeros((3, width, MAX_BINS)).nbytes
        )
        split_fn = partial(_split_node, nodes, growth, limit, width)
        splits = reduce_and_finalize_by_key(
            histograms_rdd, len(open_ids), histogram_bytes, _merge_histograms, split_fn
        )
        nodes[open_ids] = [splits[node_id][0] for node_id in open_ids]
        parent_ids = open_ids[nodes["gain"][open_ids] > 0]
        nodes["child"][parent_ids] = (
            len(nodes) + 2 * np.arange(len(parent_ids)) - parent_ids
        )
        nodes = np.concatenate(
            [nodes, *(splits[node_id][1:] for node_id in parent_ids)]
        )
        cursor = open_ids[-1] + 1
    return nodes


def _compute_histograms(
    nodes: np.ndarray, opened: set[int], sample: Sample, tries: int, block: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each open node's in-bag row count, total weight and weighted label sum per sampled feature and bin.

    A node needs more than ``tries`` features only if those are all constant, in which case they are also
    constant in every block.
    """
    columns = np.ascontiguousarray(block["bins"].T)
    row_ids = block[ROW_ID].copy()
    labels = sample.scale.whole(block[LABEL])
    train_mask = block[FOLD] != sample.held_fold
    for root in np.flatnonzero(
        nodes["root"] & np.isin(nodes["tree"], nodes["tree"][list(opened)])
    ).tolist():
        (bootstrap_weights,) = subtrees.bootstrap_counts(
            get_tree_ids(nodes[root]), row_ids
        )
        for node_id, indices in group_rows_by_leaf(
            nodes, root, columns, np.flatnonzero(train_mask & (bootstrap_weights > 0))
        ):
            if node_id not in opened:
                continue
            (feature_order,) = subtrees.feature_order(
                nodes["key"][[node_id]], len(columns)
            )
            sampled_columns = [
                columns[feature].take(indices) for feature in feature_order[:tries]
            ]
            if not any(np.ptp(bins) for bins in sampled_columns):
                sampled_columns += [
                    columns[feature].take(indices) for feature in feature_order[tries:]
                ]
            weights = bootstrap_weights.take(indices)
            histograms = np.zeros((3, len(sampled_columns), MAX_BINS), np.int64)
            increments = 1, weights, weights * labels.take(indices)
            for i, bins in enumerate(sampled_columns):
                bin_indices = bins.astype(np.intp)
                for histogram, increment in zip(histograms[:, i], increments):
                    np.add.at(histogram, bin_indices, increment)
            yield node_id, histograms


def _merge_histograms(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum two sets of histograms, keeping only the features present in both."""
    return left[:, : right.shape[1]] + right[:, : left.shape[1]]


def _split_node(
    nodes: np.ndarray,
    growth: GrowthParams,
    limit: int,
    width: int,
    number: int,
    histograms: np.ndarray,
) -> np.ndarray:
    """Return node ``number`` with its value and best split set, followed by its two children if it was split."""
    node = nodes[[number]]
    count, weight, label_sum = histograms[:, 0].sum(axis=1)
    node["value"] = label_sum / weight
    (feature_order,) = subtrees.feature_order(node["key"], width)
    non_constant = np.flatnonzero(np.count_nonzero(histograms[0], axis=1) > 1)
    if node["depth"][0] == growth.max_depth or not len(non_constant):
        return node
    sampled_features = feature_order[: max(growth.tries, non_constant[0] + 1)]
    left_count, left_weight, left_label_sum = histograms[
        :, : len(sampled_features)
    ].cumsum(axis=2)
    is_valid_split = np.minimum(left_count, count - left_count) >= growth.min_leaf
    gains = subtrees.compute_split_gains(
        left_label_sum, left_weight, weight, label_sum / weight, is_valid_split
    )
    best_index, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    if not gains[best_index, split_bin]:
        return node
    next_bin = (left_count[best_index] > left_count[best_index, split_bin]).argmax()
    children = node.repeat(2)
    children["root"], children["depth"], children["key"] = (
        False,
        node["depth"] + 1,
        subtrees.child_keys(node["key"]),
    )
    children["crowded"] = (
        np.array(
            [
                left_count[best_index, split_bin],
                count - left_count[best_index, split_bin],
            ]
        )
        > limit
    )
    node["feature"], node["threshold"], node["gain"] = (
        sampled_features[best_index],
        (split_bin + next_bin) / 2,
        gains[best_index, split_bin] * weight,
    )
    return np.concatenate([node, children])
