"""Tests for the reduced two-candidate random forest grid used in routine training runs."""

from unittest import mock

from shelfcast.models import forest
from shelfcast.models.mllib_trees import MllibTrees
from shelfcast.queries.training import REDUCED_GRIDS
from tests.test_tree_models import generate_examples


def test_reduced_grid_is_subset_of_full_grid_and_fits_one_forest_per_fold(spark):
    family = forest.RandomForest()
    candidates = family.candidates(REDUCED_GRIDS["rf"])
    assert [(params["n_estimators"], params["max_depth"]) for params in candidates] == [
        (200, 10),
        (200, 20),
    ]
    assert all(params in family.candidates() for params in candidates)
    with mock.patch.object(MllibTrees, "fit", side_effect=AssertionError):
        with mock.patch.object(
            forest, "held_out_errors", wraps=forest.held_out_errors
        ) as held_out_errors_spy:
            errors = family.fold_errors(
                generate_examples(spark, rows=200).folds(2), candidates
            )
    assert errors.shape == (2, 2) and held_out_errors_spy.call_count == 2
