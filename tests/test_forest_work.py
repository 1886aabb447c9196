"""Tests that deep forest optimizations reduce per-tree work without changing the trees."""

from unittest import mock

import numpy as np
import pytest

from shelfcast.models import deep_forest, subtrees
from shelfcast.models.binned import TASK_ROWS_CONFIG_KEY
from shelfcast.models.forest import RandomForest
from tests.support import assert_same_rows, settings
from tests.test_subtrees import generate_rows
from tests.test_tree_models import generate_examples


def test_stored_trees_share_shuffled_rows_when_leaves_fit_in_one_task(spark):
    examples = generate_examples(spark, rows=200)
    params = {"n_estimators": 90, "max_depth": 20, "min_samples_leaf": 4}
    expected = RandomForest().fit(examples, params).predict(examples.table)
    with settings(spark, {TASK_ROWS_CONFIG_KEY: "250"}):
        with mock.patch.object(
            deep_forest, "_route", wraps=deep_forest._route
        ) as shuffle_spy:
            model = RandomForest().fit(examples, params)
            assert_same_rows(model.predict(examples.table), expected, tolerance=0)
    assert shuffle_spy.call_count == 4
    assert np.concatenate(model.crowns)["trees"].tolist() == [5] * 18


@pytest.mark.parametrize(
    ("min_leaf", "max_depth", "most"),
    [(1, None, 500), (4, 20, 125), (4, 3, 8), (900, None, 1)],
)
def test_leaf_count_is_bounded_by_growth_params(min_leaf, max_depth, most):
    growth_params = subtrees.GrowthParams(3, min_leaf, max_depth)
    nodes, _ = subtrees.grow_subtrees(*generate_rows(500, 3), growth_params)
    assert (
        np.count_nonzero(nodes["child"] == 0) <= growth_params.most_leaves(500) == most
    )


def test_unsplittable_feature_is_not_sorted_below_root():
    x, *other_args = generate_rows(200, 3)
    x[3:, 1] = 7
    with mock.patch.object(
        subtrees, "_sort_columns", wraps=subtrees._sort_columns
    ) as sort_spy:
        subtrees.grow_subtrees(x, *other_args, subtrees.GrowthParams(3, 4, None))
    root_features, *descendant_features = (
        set(call.args[-1]) for call in sort_spy.call_args_list
    )
    assert root_features == {0, 1, 2} and set.union(*descendant_features) == {0, 2}


@pytest.mark.parametrize("width", [8, 16, 17])
def test_padding_does_not_affect_splits_on_highest_bins(monkeypatch, width):
    x, *other_args = generate_rows(300, width, trees=4)
    x = 255 - x % 7

    def fit_predict() -> np.ndarray:
        with np.errstate(all="raise"):
            nodes, _ = subtrees.grow_subtrees(
                x, *other_args, subtrees.GrowthParams(3, 2, None)
            )
        return nodes["value"][subtrees.leaves(nodes, x)]

    sort_based_predictions = fit_predict()
    monkeypatch.setattr(subtrees, "HISTOGRAM_ROWS", 2)
    assert np.array_equal(sort_based_predictions, fit_predict())
