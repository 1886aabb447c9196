"""Tests for column-wise prediction with boosted trees."""

import tracemalloc
from itertools import islice

import numpy as np

from shelfcast.models import histogram_trees
from shelfcast.models.boosting import BoostedTrees
from shelfcast.models.subtrees import leaves


def test_columnwise_predictions_match_rowwise_with_bounded_memory():
    rng = np.random.default_rng(0)
    tree_params = histogram_trees.TreeParams(0.1, 8, 15, 0.0)
    num_trees = 100
    bins = rng.integers(0, 25, (8000, 3)) + 25 * np.arange(3)
    residuals = rng.integers(-9999, 9999, 8000)
    nodes = np.concatenate(
        list(
            islice(
                histogram_trees.grow_trees(
                    bins, residuals, np.arange(75) // 25, tree_params
                ),
                num_trees,
            )
        )
    )
    nodes["threshold"], nodes["value"], x = (
        (nodes["threshold"] - 40) / 7,
        nodes["value"] / 3,
        (bins - 40) / 7,
    )
    x[:3, 1] = np.nan, np.inf, -np.inf
    tracemalloc.start()
    try:
        predictions = BoostedTrees(0.1, nodes).values(x)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        predictions, sum(nodes["value"][leaves(nodes, x)], np.full(len(x), 0.1))
    )
    assert peak_bytes < 2 * num_trees * len(x)
