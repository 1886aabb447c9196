"""Tests for the number of shuffles in a random forest hyperparameter search."""

from unittest import mock

import pytest

from shelfcast.models import deep_forest
from shelfcast.models.binned import TASK_ROWS_CONFIG_KEY
from shelfcast.models.forest import RandomForest
from tests.support import settings
from tests.test_tree_models import generate_examples


def test_shuffles_once_per_forest_when_rows_fit_in_one_task(spark):
    estimator = RandomForest()
    examples = generate_examples(spark, rows=200)
    candidates = estimator.candidates(
        {"n_estimators": [7, 40], "max_depth": [2, None], "use_mllib": [False]}
    )
    folds = examples.folds(2)
    errors = estimator.fold_errors(folds, candidates)
    importances = estimator.importances(examples, candidates[-1])
    with settings(spark, {TASK_ROWS_CONFIG_KEY: "400"}):
        with mock.patch.object(
            deep_forest, "_route", wraps=deep_forest._route
        ) as shuffle_spy:
            assert estimator.fold_errors(folds, candidates) == pytest.approx(
                errors, rel=1e-12
            )
            assert estimator.importances(examples, candidates[-1]) == pytest.approx(
                importances, rel=1e-12
            )
    assert shuffle_spy.call_count == 3
