"""Tests for distributed gradient boosting against a sequential, leaf-wise NumPy reference."""

import numpy as np
import pytest

from shelfcast.models.binned import TASK_ROWS_CONFIG_KEY
from shelfcast.models.boosting import GradientBoosting
from shelfcast.models.examples import Examples
from shelfcast.models.roles import Roles
from shelfcast.operators import blocks
from shelfcast.sources.tables import create_local_table
from tests import brute_force
from tests.brute_force import rmse
from tests.support import settings


def generate_rows(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels: three low-cardinality features (one bin per value) and one constant feature."""
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 25, (count, 3)), np.ones(count)])
    return x, x[:, 0] * (x[:, 1] > 12) + np.abs(x[:, 2] - 9) + rng.normal(size=count)


def prepare_examples(spark, x, y) -> Examples:
    rows = [(index, *row) for index, row in enumerate(np.column_stack([x, y]).tolist())]
    rows += [(-1, None, 1.0, 1.0, 1.0, 1.0), (-2, 1.0, 1.0, 1.0, 1.0, float("nan"))]
    df = create_local_table(
        spark, rows, "row_id long, a double, b double, c double, d double, y double"
    )
    return Examples.prepare(df, Roles.of(df))


def get_fitted_values(examples: Examples, params: dict) -> np.ndarray:
    predictions_df = GradientBoosting().fit(examples, params).predict(examples.table)
    return predictions_df.toPandas().sort_values("row_id").prediction.to_numpy()


@pytest.mark.parametrize(
    ("leaves", "depth", "penalty"), [(7, None, 0.0), (31, 3, 15.0)]
)
def test_sequential_growth_matches_reference(spark, leaves, depth, penalty):
    x, y = generate_rows(900)
    tree_params = {
        "max_leaf_nodes": leaves,
        "max_depth": depth,
        "l2_regularization": penalty,
    }
    actual = get_fitted_values(
        prepare_examples(spark, x, y), {"max_iter": 8, "patience": None, **tree_params}
    )
    assert actual == pytest.approx(
        brute_force.fit_predict_leafwise_boosting(
            x, y, 8, leaves, depth or leaves, penalty
        ),
        abs=1e-5,
    )


def test_concurrent_growth_approximates_sequential_growth(spark):
    x, y = generate_rows(900)
    expected = brute_force.fit_predict_leafwise_boosting(x, y, 25, 12, 8, 0.0)
    params = {
        "max_iter": 25,
        "max_leaf_nodes": 12,
        "patience": None,
        "trees_at_once": 10,
    }
    actual = get_fitted_values(prepare_examples(spark, x, y), params)
    assert rmse(actual - y) == pytest.approx(rmse(expected - y), rel=0.05)
    assert np.corrcoef(actual, expected)[0, 1] > 0.995


def test_models_and_scores_are_independent_of_partitioning_batching_and_merge_order(
    spark, monkeypatch
):
    examples = prepare_examples(spark, *generate_rows(900))
    estimator = GradientBoosting()
    candidates = estimator.candidates(
        {"max_iter": [5, 2], "max_depth": [2], "l2_regularization": range(6)}
    )
    baseline_model = estimator.fit(examples, candidates[0])
    errors = estimator.fold_errors(examples.folds(2), candidates)
    with settings(spark, {TASK_ROWS_CONFIG_KEY: "800"}):
        assert estimator.fold_errors(examples.folds(2), candidates) == pytest.approx(
            errors, rel=1e-12
        )
        monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)
        assert np.array_equal(
            estimator.fit(examples, candidates[0]).nodes, baseline_model.nodes
        )


def test_fold_error_changes_with_each_hyperparameter_and_matches_standalone_fit(spark):
    estimator = GradientBoosting()
    folds = prepare_examples(spark, *generate_rows(1800)).folds(2)
    overrides = {
        "learning_rate": 0.06,
        "max_iter": 20,
        "max_depth": 3,
        "l2_regularization": 0.001,
        "max_leaf_nodes": 9,
    }
    candidates = [
        estimator.settings(),
        *(estimator.settings({name: value}) for name, value in overrides.items()),
    ]
    errors = estimator.fold_errors(folds, candidates)[:, 0]
    assert len(set(errors)) == len(candidates)
    for params, error in zip(candidates, errors):
        predictions = (
            estimator.fit(folds.without(0), params).predict(folds.only(0)).toPandas()
        )
        assert error == pytest.approx(
            np.square(predictions.prediction - predictions.label).sum(), rel=1e-6
        )


@pytest.mark.parametrize("count", [90, 900])
def test_early_stopping_triggers_on_noise_only_when_enabled(spark, count):
    examples = prepare_examples(
        spark, generate_rows(count)[0], np.random.default_rng(0).normal(size=count)
    )
    models = [
        GradientBoosting().fit(examples, {"max_iter": 80, "patience": patience})
        for patience in (10, None)
    ]
    early_stop_tree_count, full_tree_count = (
        model.nodes["root"].sum() for model in models
    )
    assert 10 <= early_stop_tree_count < 30 and full_tree_count == 80


@pytest.mark.parametrize(
    ("count", "is_constant"), [(1, False), (30, False), (200, True)]
)
def test_predicts_mean_when_no_split_is_possible(spark, count, is_constant):
    x, y = generate_rows(count)
    y = np.full(count, 0.1) if is_constant else y
    assert get_fitted_values(prepare_examples(spark, x, y), {}) == pytest.approx(
        np.full(count, y.mean()), abs=1e-4
    )
