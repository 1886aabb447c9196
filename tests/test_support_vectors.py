"""Tests comparing primal support vector regression (SVR) fits with the exact dual solution."""

import itertools

import numpy as np
import pandas as pd
import pytest

from shelfcast.models import quasi_newton
from shelfcast.models.examples import Examples
from shelfcast.models.kernel_maps import KernelMap
from shelfcast.models.roles import Roles
from shelfcast.models.svr import ConvergenceWarning, SupportVectorRegression
from shelfcast.queries import training
from tests.brute_force import Sample, fit_exact_svr, kernel_matrix, rmse


def read_sample(data_dir) -> Sample:
    return Sample.of(pd.read_parquet(f"{data_dir}/model_train.parquet"))


def exact_svr_predictions(sample, train_idx, val_idx, kernel, c=100.0, epsilon=0.1):
    dual_coef, intercept, _ = fit_exact_svr(
        kernel_matrix(kernel, sample.x[train_idx], sample.x[train_idx]),
        sample.y[train_idx],
        c,
        epsilon,
    )
    return (
        kernel_matrix(kernel, sample.x[val_idx], sample.x[train_idx]) @ dual_coef
        + intercept
    )


def test_grid_search_scores_match_independent_exact_fits(spark, tiny_dir):
    sample = read_sample(tiny_dir)
    result = training.grid_search_svr(spark, tiny_dir).collect()
    assert len(result) == 150 and sum(row.is_best for row in result) == 1
    for row in result[::13]:
        folds = sample.folds(10, sample.holdout()[1])
        params = row.kernel, row.c, row.epsilon
        errors = [
            rmse(
                exact_svr_predictions(sample, train_idx, val_idx, *params)
                - sample.y[val_idx]
            )
            for train_idx, val_idx in folds
        ]
        assert row.mean_rmse == pytest.approx(np.mean(errors), rel=0.01)


def test_end_to_end_predictions_match_exact_solution_for_best_params(spark, tiny_dir):
    sample = read_sample(tiny_dir)
    all_rows = slice(None)
    folds = sample.folds(10, sample.holdout()[1])
    grid = SupportVectorRegression.grid

    def mean_rmse(params):
        return np.mean(
            [
                rmse(
                    exact_svr_predictions(sample, train_idx, val_idx, *params)
                    - sample.y[val_idx]
                )
                for train_idx, val_idx in folds
            ]
        )

    best_params = min(itertools.product(grid["kernel"], grid["c"]), key=mean_rmse)
    result_pdf = (
        training.train_predict_svr(spark, tiny_dir)
        .toPandas()
        .set_index(["split_name", "row_id"])
    )
    predictions = result_pdf.item_outlet_sales["train"][sample.frame.row_id]
    assert (
        np.corrcoef(
            predictions, exact_svr_predictions(sample, all_rows, all_rows, *best_params)
        )[0, 1]
        > 0.999
    )
    assert (
        np.abs(predictions - sample.y).mean()
        < np.abs(np.median(sample.y) - sample.y).mean()
    )


@pytest.mark.parametrize("slope", [0.0, 3.0])
def test_linear_fit_is_robust_to_outliers(spark, slope):
    rows = [
        (i, float(i), slope * i + 5 + (1e6 if i % 20 == 3 else 0)) for i in range(200)
    ]
    df = spark.createDataFrame(rows, "row_id long, x double, y double")
    examples = Examples.prepare(df, Roles.of(df))
    model = SupportVectorRegression().fit(
        examples, {"kernel": "linear", "c": 1000.0, "epsilon": 0.0}
    )
    assert model.weights[0] / examples.scaler.scales[0] == pytest.approx(
        slope, abs=0.05
    )


@pytest.mark.parametrize(
    ("kernel", "width", "components", "tolerance"),
    [("poly", 11, 286, 1e-12), ("poly", 60, 20_000, 0.2), ("rbf", 11, 8192, 0.04)],
)
def test_feature_map_inner_products_approximate_kernel(
    kernel, width, components, tolerance
):
    x = np.random.default_rng(0).normal(size=(20, width))
    features = KernelMap.draw(kernel, 1 / width, components, width)(x)
    assert features.shape == (20, components)
    assert features @ features.T == pytest.approx(
        kernel_matrix(kernel, x, x), abs=tolerance
    )


def test_fit_reports_non_convergence_at_max_evaluations(
    spark, tiny_dir, tmp_path, monkeypatch
):
    df = spark.read.parquet(f"{tiny_dir}/model_train.parquet")
    examples = Examples.prepare(df, Roles.of(df))
    family = SupportVectorRegression()
    assert family.fit(examples, {"components": 64}).converged
    monkeypatch.setattr(quasi_newton, "MAX_EVALUATIONS", 1)
    with pytest.warns(ConvergenceWarning, match="1 of 1"):
        family.fit(examples, {"components": 64}).save(spark, str(tmp_path))
    loaded_model = family.load(spark, str(tmp_path))
    assert not loaded_model.converged and len(loaded_model.weights) == 64
