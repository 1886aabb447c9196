"""Tests for the histograms computed for the top nodes of deep trees."""

import numpy as np

from shelfcast.models import crowns, subtrees
from shelfcast.models.binned import MAX_BINS, LabelScale, packed_row_dtype
from shelfcast.models.examples import NO_FOLD

WIDTH, TRIES = 144, 12


def build_root_and_histogram(
    bins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    block = np.zeros(len(bins), packed_row_dtype(WIDTH))
    root = np.zeros(1, crowns.TOP_TREE_NODE)
    block["row_id"], block["label"], block["bins"] = np.arange(len(bins)), labels, bins
    root["root"], root["crowded"], root["trees"] = True, True, 1
    ((_, histogram),) = crowns._compute_histograms(
        root, {0}, crowns.Sample(LabelScale(0.0, 1.0), NO_FOLD), TRIES, block
    )
    return root, histogram


def test_histograms_include_only_sampled_features():
    bins = np.random.default_rng(0).integers(0, MAX_BINS, (500, WIDTH))
    labels = np.arange(500)
    root, histogram = build_root_and_histogram(bins, labels)
    (sample_counts,), (order,) = subtrees.bootstrap_counts(
        np.arange(1), np.arange(500)
    ), subtrees.feature_order(root["key"], WIDTH)
    row_stats = sample_counts > 0, sample_counts, sample_counts * labels
    assert np.array_equal(
        histogram,
        [
            [np.bincount(column, weights, MAX_BINS) for column in bins.T[order[:TRIES]]]
            for weights in row_stats
        ],
    )


def test_splits_on_last_sampled_feature_when_it_varies_only_across_blocks():
    last_feature = subtrees.feature_order(np.zeros(1, np.uint64), WIDTH)[0, -1]
    bins = np.zeros((2, 50, WIDTH), int)
    bins[1, :, last_feature] = 4
    (root, left), (_, right) = (
        build_root_and_histogram(block_bins, block_bins[:, last_feature])
        for block_bins in bins
    )
    merged = crowns._merge_histograms(left, right)
    node, *children = crowns._split_node(
        root, subtrees.GrowthParams(TRIES, 2, None), 10, WIDTH, 0, merged
    )
    assert (node["feature"], node["threshold"], len(children)) == (last_feature, 2, 2)
