"""Test boosted trees grown locally, with all training rows in memory."""

from unittest import mock

import numpy as np
import pytest

from shelfcast.models import histogram_trees
from shelfcast.models.subtrees import leaves


@pytest.mark.parametrize(
    ("depth", "max_leaves", "penalty"), [(30, 31, 0.0), (5, 63, 3.0)]
)
def test_best_first_growth_matches_level_wise_growth_and_scans_fewer_rows(
    depth, max_leaves, penalty
):
    rng = np.random.default_rng(0)
    params = histogram_trees.TreeParams(0.1, depth, max_leaves, penalty)
    bins = rng.integers(0, 25, (4000, 3)) + 25 * np.arange(3)
    bin_features = np.arange(3).repeat(25)
    residuals = np.rint(100 * bins[:, 0] * bins[:, 1] + 1000 * rng.normal(size=4000))
    trees = histogram_trees.grow_trees(bins, residuals, bin_features, params)
    train_mask = np.ones(4000, bool)

    def grow_level_wise() -> np.ndarray:
        finished = []
        growing = histogram_trees.new_tree(0)
        while not finished:
            histograms = histogram_trees.tally(
                growing, bins, bins.T, residuals, train_mask, len(bin_features)
            )
            finished, growing = histogram_trees.deepen(
                growing, histograms, bin_features, params
            )
        return finished[0]

    def grow_and_count_rows(grow) -> tuple[np.ndarray, int]:
        with mock.patch.object(
            histogram_trees, "_histogram", wraps=histogram_trees._histogram
        ) as histogram_spy:
            return grow(), sum(
                len(call.args[2]) for call in histogram_spy.call_args_list
            )

    for _ in range(3):
        (tree, best_first_rows), (expected, level_wise_rows) = grow_and_count_rows(
            lambda: next(trees)
        ), grow_and_count_rows(grow_level_wise)
        assert (
            np.array_equal(tree, expected) and best_first_rows < 0.7 * level_wise_rows
        )
        residuals = residuals - tree["value"][leaves(tree, bins)[0]]
