"""Tests for where gradient boosting aggregates histograms and how many passes it makes over the data."""

from unittest import mock

import numpy as np
import pytest

from shelfcast.models import boosting, histogram_trees
from shelfcast.models.binned import TASK_ROWS_CONFIG_KEY
from shelfcast.models.boosting import GradientBoosting
from shelfcast.models.subtrees import leaves
from tests.support import settings
from tests.test_boosting import prepare_examples, generate_rows


def test_splits_are_computed_on_executors(spark):
    examples = prepare_examples(spark, *generate_rows(300))
    with settings(spark, {TASK_ROWS_CONFIG_KEY: "299"}):
        with mock.patch.object(
            histogram_trees, "deepen", wraps=histogram_trees.deepen
        ) as driver_deepen_spy:
            model = GradientBoosting().fit(examples, {"max_iter": 1, "max_depth": 1})
    assert np.array_equal(model.nodes["child"], [1, 0, 0])
    driver_deepen_spy.assert_not_called()


def test_training_takes_one_pass_per_tree_level(spark):
    examples = prepare_examples(spark, *generate_rows(300))
    params = {"max_iter": 3, "max_depth": 2}
    expected = GradientBoosting().fit(examples, params)
    with settings(spark, {TASK_ROWS_CONFIG_KEY: "299"}):
        with mock.patch.object(
            boosting, "_sum_and_deepen", wraps=boosting._sum_and_deepen
        ) as pass_spy:
            assert np.array_equal(
                GradientBoosting().fit(examples, params).nodes, expected.nodes
            )
    # One extra pass is needed to score the final tree.
    assert pass_spy.call_count == 3 * 2 + 1


@pytest.mark.parametrize("max_leaves", [1, 2, 31, 200])
def test_columnwise_traversal_matches_rowwise_traversal(max_leaves):
    rng = np.random.default_rng(0)
    tree_params = histogram_trees.TreeParams(0.1, 99, max_leaves, 0.0)
    bins = rng.integers(0, 25, (8000, 3)) + 25 * np.arange(3)
    residuals = rng.integers(-9999, 9999, 8000)
    tree = next(
        histogram_trees.grow_trees(
            bins, residuals, np.arange(3).repeat(25), tree_params
        )
    )
    assert len(tree) == 2 * max_leaves - 1
    assert np.array_equal(
        histogram_trees.predict_tree(tree, bins.T), tree["value"][leaves(tree, bins)[0]]
    )
