"""Tests comparing random forests and boosted trees with reference implementations on held-out data."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, rand, when

from shelfcast.models import subtrees
from shelfcast.models.binned import TASK_ROWS_CONFIG_KEY
from shelfcast.models.catalog import FAMILIES
from shelfcast.models.crowns import TOP_TREES_PER_WAVE
from shelfcast.models.deep_forest import DeepForest
from shelfcast.models.examples import Examples
from shelfcast.models.mllib_trees import MllibTrees
from shelfcast.models.roles import Roles
from shelfcast.queries import training
from tests import brute_force
from tests.brute_force import Sample, rmse
from tests.support import assert_same_rows, settings


@pytest.fixture(scope="module")
def sample(sample_dir) -> Sample:
    return Sample.of(pd.read_parquet(f"{sample_dir}/model_train.parquet"))


@pytest.fixture(scope="module")
def plain_errors(sample) -> dict[str, np.ndarray]:
    train_idx, val_idx = sample.holdout()
    x = sample.x[train_idx]
    y = sample.y[train_idx]
    x_val = sample.x[val_idx]
    linear_models = {
        "linreg": brute_force.ridge(x, y),
        "ridge": brute_force.ridge(x, y, 1),
        "bayes": brute_force.bayesian_ridge(x, y)[:2],
    }
    predictions = {
        name: x_val @ weights + intercept
        for name, (weights, intercept) in linear_models.items()
    }
    predictions["rf"] = brute_force.fit_predict_forest(
        x, y, x_val, trees=30, depth=10, min_leaf=4, tries=5
    )[0]
    predictions["hgb"] = brute_force.fit_predict_boosting(
        x, y, x_val, iterations=100, depth=4, learning_rate=0.1
    )
    return {name: y_pred - sample.y[val_idx] for name, y_pred in predictions.items()}


def generate_examples(spark, rows=600, copies=0) -> Examples:
    """Generate examples whose target is a step function of ``a`` plus a linear term in ``b``.

    Feature ``c`` is constant. ``copies`` is the number of extra rows with identical feature values.
    """
    a, b = (
        when(col("id") < rows, rand(seed)).otherwise(0.25).alias(name)
        for seed, name in enumerate("ab")
    )
    df = spark.range(rows + copies, numPartitions=3).select(
        col("id").alias("row_id"), a, b, lit(7.0).alias("c")
    )
    df = df.withColumn("y", (col("a") > 0.5).cast("double") * 10 + col("b"))
    return Examples.prepare(df, Roles.of(df))


@pytest.mark.parametrize(
    "query", [training.train_predict_forest, training.train_predict_boosting]
)
def test_end_to_end_predictions_beat_least_squares_and_match_reference_forest(
    spark, tiny_dir, query
):
    sample = Sample.of(pd.read_parquet(f"{tiny_dir}/model_train.parquet"))
    test_pdf = pd.read_parquet(f"{tiny_dir}/model_test.parquet")
    predictions = (
        query(spark, tiny_dir)
        .toPandas()
        .set_index(["split_name", "row_id"])
        .item_outlet_sales
    )
    weights, intercept = brute_force.ridge(sample.x, sample.y)
    assert rmse(predictions["train"][sample.frame.row_id] - sample.y) < rmse(
        sample.x @ weights + intercept - sample.y
    )
    complete_pdf = test_pdf[np.isfinite(test_pdf).all(axis=1)]
    assert len(predictions["test"]) == len(test_pdf) and set(
        predictions["test"].dropna().index
    ) == set(complete_pdf.row_id)
    expected = brute_force.fit_predict_forest(
        sample.x,
        sample.y,
        sample.scaled(complete_pdf),
        trees=50,
        depth=10,
        min_leaf=4,
        tries=5,
    )[0]
    assert np.corrcoef(predictions["test"][complete_pdf.row_id], expected)[0, 1] > 0.9


@pytest.mark.parametrize(
    ("name", "query", "count", "distinct", "plain"),
    [
        (
            "rf",
            training.grid_search_forest,
            144,
            54,
            {
                (200, 10, 4, "0.5"): lambda *rows: brute_force.fit_predict_forest(
                    *rows, 40, 10, 4, 5
                )[0],
                (800, None, 1, "sqrt"): lambda *rows: brute_force.fit_predict_forest(
                    *rows, 40, 99, 1, 3
                )[0],
                (400, 20, 2, "all"): lambda *rows: brute_force.fit_predict_forest(
                    *rows, 30, 20, 2, 11
                )[0],
            },
        ),
        (
            "hgb",
            training.grid_search_boosting,
            243,
            9,
            {
                (0.1, 300, 8, 0.0, 31): lambda *rows: brute_force.fit_predict_boosting(
                    *rows, 40, 8, 0.1
                ),
                (
                    0.03,
                    900,
                    None,
                    0.01,
                    127,
                ): lambda *rows: brute_force.fit_predict_boosting(*rows, 120, 8, 0.03),
            },
        ),
    ],
)
def test_full_grid_search_scores_every_candidate(
    spark, tiny_dir, name, query, count, distinct, plain
):
    rows = query(spark, tiny_dir).collect()
    scores = {row[: len(next(iter(plain)))]: row.mean_rmse for row in rows}
    assert len(scores) == count and [row.mean_rmse for row in rows if row.is_best] == [
        min(scores.values())
    ]
    assert len(set(scores.values())) >= distinct
    sample = Sample.of(pd.read_parquet(f"{tiny_dir}/model_train.parquet"))
    x = sample.x
    y = sample.y
    folds = sample.folds(10, sample.holdout()[1])
    for candidate, fit_predict in plain.items():
        errors = [
            rmse(fit_predict(x[train_idx], y[train_idx], x[val_idx]) - y[val_idx])
            for train_idx, val_idx in folds
        ]
        assert scores[candidate] == pytest.approx(np.mean(errors), rel=0.1)


def test_subtree_splits_match_reference_tree():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 40, (300, 4), np.uint8)
    y = rng.integers(-(10**6), 10**6, 300)
    sample_counts = subtrees.bootstrap_counts(np.arange(1), np.arange(300))
    nodes, gains = subtrees.grow_subtrees(
        x, y, sample_counts, np.zeros(1, np.uint64), subtrees.GrowthParams(4, 5, 4)
    )
    in_bag = sample_counts[0] > 0
    expected_gains = np.zeros(4)
    x = x.astype(float)
    for depth in (2, None):
        expected_gains[:] = 0
        expected = brute_force.fit_predict_tree(
            x[in_bag],
            1.0 * y[in_bag],
            sample_counts[0, in_bag],
            x,
            depth or 4,
            5,
            4,
            rng,
            expected_gains,
        )
        assert nodes["value"][subtrees.leaves(nodes, x, depth)[0]] == pytest.approx(
            expected
        )
    assert gains[0] == pytest.approx(expected_gains)


def test_bootstrap_samples_are_independent_across_trees():
    sample_counts = subtrees.bootstrap_counts(np.arange(20), np.arange(-5000, 5000))
    assert (
        sample_counts.mean(),
        sample_counts.var(),
        np.mean(sample_counts == 0),
    ) == pytest.approx((1, 1, np.exp(-1)), abs=0.01)
    assert np.corrcoef(sample_counts) == pytest.approx(np.eye(20), abs=0.05)


def test_task_size_does_not_affect_predictions_importances_or_search_scores(
    spark, as_if_large
):
    examples = generate_examples(spark, copies=400)
    family = FAMILIES["rf"]
    candidates = family.candidates(
        {"n_estimators": [18, 3], "max_depth": [None, 1], "use_mllib": [False]}
    )

    def fit_and_evaluate():
        model = family.fit(examples, candidates[0])
        predictions = (
            model.predict(examples.table)
            .orderBy("row_id")
            .toPandas()
            .prediction.to_numpy()
        )
        errors = family.fold_errors(examples.folds(2), candidates)
        return model, predictions, family.importances(examples, candidates[0]), errors

    _, *baseline_results = fit_and_evaluate()
    with settings(spark, {TASK_ROWS_CONFIG_KEY: "110"}):
        model, *small_task_results = fit_and_evaluate()
    for actual, expected in zip(small_task_results, baseline_results):
        assert actual == pytest.approx(expected, rel=1e-12)
    assert len(set(baseline_results[0][600:])) == 1
    assert [top_nodes["root"].sum() for top_nodes in model.crowns] == [
        TOP_TREES_PER_WAVE,
        2,
    ]
    assert any(
        (top_nodes["crowded"] & (top_nodes["child"] == 0)).any()
        for top_nodes in model.crowns
    )


@pytest.mark.parametrize("use_mllib", [True, False])
def test_constant_features_and_targets_yield_zero_importance(spark, use_mllib):
    examples = generate_examples(spark)
    params = {"n_estimators": 20, "use_mllib": use_mllib}
    step_importance, linear_importance, constant_importance = FAMILIES[
        "rf"
    ].importances(examples, params)
    assert step_importance > linear_importance > constant_importance == 0
    constant_target_examples = examples.with_rows(
        examples.table.withColumn("label", lit(3.0)), examples.rows
    )
    assert not FAMILIES["rf"].importances(constant_target_examples, params).any()


@pytest.mark.parametrize(("max_depth", "kind"), [(4, MllibTrees), (None, DeepForest)])
def test_hyperparameters_determine_forest_implementation(
    spark, tmp_path, max_depth, kind
):
    examples = generate_examples(spark)
    family = FAMILIES["rf"]
    params = family.settings(
        {"n_estimators": 5, "max_depth": max_depth, "max_features": "all"}
    )
    model = family.fit(examples, params)
    model.save(spark, str(tmp_path))
    loaded_model = family.load(spark, str(tmp_path))
    assert isinstance(loaded_model, kind)
    assert_same_rows(
        loaded_model.predict(examples.table), model.predict(examples.table), tolerance=0
    )
    assert family.fold_errors(examples.folds(2), [params]).sum() / examples.rows < 0.5


@pytest.mark.parametrize(
    ("name", "grid", "tolerance"),
    [
        (
            "rf",
            {
                "n_estimators": [15, 30],
                "max_depth": [2, None],
                "min_samples_leaf": [1, 30],
            },
            1e-9,
        ),
        (
            "rf",
            {
                "n_estimators": [15, 30],
                "max_depth": [2, None],
                "max_features": ["all"],
                "use_mllib": [False],
            },
            1e-9,
        ),
        # Boosting bins all folds together, which slightly shifts the split thresholds of continuous features.
        (
            "hgb",
            {"max_iter": [2, 12], "max_leaf_nodes": [4], "learning_rate": [0.3]},
            0.25,
        ),
    ],
)
def test_shared_grid_search_fits_match_independent_fits(spark, name, grid, tolerance):
    family = FAMILIES[name]
    folds = generate_examples(spark).folds(2)
    candidates = family.candidates(grid)
    errors = family.fold_errors(folds, candidates)
    assert len(set(errors[:, 0])) >= len(candidates) - 2
    assert family.fold_errors(folds, candidates[:1])[0] == pytest.approx(
        errors[0], rel=1e-12
    )
    for index in (0, -1):
        predictions_pdf = (
            family.fit(folds.without(0), candidates[index])
            .predict(folds.only(0))
            .toPandas()
        )
        expected = np.square(predictions_pdf.prediction - predictions_pdf.label).sum()
        assert errors[index, 0] == pytest.approx(expected, rel=tolerance)


def test_training_report_matches_reference_fits_for_best_params(spark, tiny_dir):
    sample = Sample.of(pd.read_parquet(f"{tiny_dir}/model_train.parquet"))
    x, y, all_rows = sample.x, sample.y, slice(None)

    def fit_predict_reference(family, params, train_idx, val_idx):
        if family == "rf":
            return brute_force.fit_predict_forest(
                x[train_idx],
                y[train_idx],
                x[val_idx],
                40,
                params["max_depth"],
                params["min_samples_leaf"],
                5,
            )[0]
        if family == "hgb":
            return brute_force.fit_predict_boosting(
                x[train_idx],
                y[train_idx],
                x[val_idx],
                params["max_iter"],
                8,
                params["learning_rate"],
            )
        if family == "svr":
            train_kernel, val_kernel = (
                brute_force.kernel_matrix(params["kernel"], x[idx], x[train_idx])
                for idx in (train_idx, val_idx)
            )
            dual_coef, intercept, _ = brute_force.fit_exact_svr(
                train_kernel, y[train_idx], params["c"], params["epsilon"]
            )
            return val_kernel @ dual_coef + intercept
        linear_solvers = {
            "linreg": brute_force.least_squares,
            "ridge": brute_force.ridge,
            "bayes": brute_force.bayesian_ridge,
        }
        weights, intercept, *_ = linear_solvers[family](
            x[train_idx], y[train_idx], **params
        )
        return x[val_idx] @ weights + intercept

    report_pdf = (
        training.training_report(spark, tiny_dir).toPandas().sort_values("fold")
    )
    candidate_counts = {
        "linreg": 4,
        "ridge": 16,
        "bayes": 243,
        "rf": 2,
        "hgb": 2,
        "svr": 150,
    }
    assert (
        len(report_pdf) == 30
        and dict(zip(report_pdf.family, report_pdf.candidates)) == candidate_counts
    )
    for family, rows in report_pdf.groupby("family"):
        first_row, folds = rows.iloc[0], sample.folds(5)
        best_params, tolerance = json.loads(first_row.best_params), y.std() * (
            0.07 if family in ("rf", "hgb", "svr") else 1e-6
        )
        errors = fit_predict_reference(family, best_params, all_rows, all_rows) - y
        assert first_row.train_rmse == pytest.approx(rmse(errors), abs=tolerance)
        assert first_row.train_mae == pytest.approx(
            np.abs(errors).mean(), abs=tolerance
        )
        expected = [
            rmse(
                fit_predict_reference(family, best_params, train_idx, val_idx)
                - y[val_idx]
            )
            for train_idx, val_idx in folds
        ]
        assert list(rows.rmse) == pytest.approx(expected, abs=tolerance)
        assert list(rows.r2) == pytest.approx(
            [
                1 - fold_rmse**2 / y[val_idx].var()
                for fold_rmse, (_, val_idx) in zip(rows.rmse, folds)
            ]
        )
        assert (first_row.n, first_row.rmse_mean, first_row.r2_std) == pytest.approx(
            (len(y), rows.rmse.mean(), np.std(rows.r2))
        )
