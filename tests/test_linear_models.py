"""Test linear models, their grid searches and their jobs against in-memory least-squares solvers."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.models.catalog import FAMILIES
from shelfcast.models.examples import Examples
from shelfcast.models.roles import Roles
from shelfcast.plans.retail import IDENTIFIERS, SALES
from shelfcast.queries import streams, training
from shelfcast.queries.cleaning_sql import FILL_TEST_FROM_TRAIN, repaired
from shelfcast.queries.common_sql import encode_categories, mark_missing
from tests import brute_force
from tests.brute_force import Sample, rmse
from tests.support import assert_same_rows, run_sql

SOLVERS = {
    "ridge": brute_force.ridge,
    "linreg": brute_force.least_squares,
    "bayes": brute_force.bayesian_ridge,
}


@pytest.fixture(scope="module")
def sample(odd_dir) -> Sample:
    return Sample.of(pd.read_parquet(f"{odd_dir}/model_train.parquet"))


def coefficient_rows(sample, weights, intercept):
    return [
        (name, float(weight))
        for name, weight in zip([*sample.features, "intercept"], [*weights, intercept])
    ]


def mean_rmse(sample, family, params):
    x, y, fold_rmses = sample.x, sample.y, []
    for train_rows, held_out_rows in sample.folds(10, sample.holdout()[1]):
        weights, intercept, *_ = SOLVERS[family](x[train_rows], y[train_rows], **params)
        fold_rmses.append(
            rmse(x[held_out_rows] @ weights + intercept - y[held_out_rows])
        )
    return float(np.mean(fold_rmses))


def fit_tuned_model(sample, family):
    candidates = FAMILIES[family].candidates() if family != "bayes" else [{}]
    best_params = min(candidates, key=lambda params: mean_rmse(sample, family, params))
    return SOLVERS[family](sample.x, sample.y, **best_params)[:2]


def expected_prediction_rows(sample, pdf, weights, intercept, identifiers=None):
    ids_pdf = (pdf if identifiers is None else identifiers)[["row_id", *IDENTIFIERS]]
    predictions = ids_pdf.assign(
        prediction=sample.scaled(pdf) @ weights + intercept
    ).astype(object)
    return list(
        predictions.where(predictions.notna(), None).itertuples(index=False, name=None)
    )


@pytest.mark.parametrize(
    ("family", "query", "every"),
    [
        ("ridge", training.grid_search_ridge, 1),
        ("linreg", training.grid_search_linear, 1),
        ("bayes", training.grid_search_bayesian, 61),
    ],
)
def test_grid_search_scores_match_reference(
    spark, odd_dir, sample, family, query, every
):
    rows = [row.asDict() for row in query(spark, odd_dir).collect()]
    assert len(rows) == len(FAMILIES[family].candidates())
    assert [row["mean_rmse"] for row in rows if row["is_best"]] == [
        min(row["mean_rmse"] for row in rows)
    ]
    for row in rows[::every]:
        params = {name: row[name] for name in FAMILIES[family].defaults}
        assert row["mean_rmse"] == pytest.approx(
            mean_rmse(sample, family, params), rel=1e-9
        )


@pytest.mark.parametrize(
    ("family", "query", "tolerance"),
    [
        ("ridge", training.train_predict_ridge, 1e-8),
        ("linreg", training.train_predict_linear, 1e-8),
        ("bayes", training.train_predict_bayesian, 1e-3),
    ],
)
def test_end_to_end_predictions_match_reference(
    spark, odd_dir, sample, family, query, tolerance
):
    model = fit_tuned_model(sample, family)
    expected = [
        (split, *row)
        for split in ("train", "test")
        for row in expected_prediction_rows(
            sample, pd.read_parquet(f"{odd_dir}/model_{split}.parquet"), *model
        )
    ]
    assert_same_rows(query(spark, odd_dir), expected, tolerance)


@pytest.mark.parametrize(
    "query", [training.score_with_saved_model, streams.stream_score_rows]
)
def test_saved_model_predictions_match_reference(spark, odd_dir, sample, query):
    test_pdf = pd.read_parquet(f"{odd_dir}/model_test.parquet")
    assert_same_rows(
        query(spark, odd_dir),
        expected_prediction_rows(
            sample, test_pdf, *brute_force.ridge(sample.x, sample.y, 1)
        ),
    )


@pytest.mark.parametrize(
    ("query", "repaired_test"),
    [
        pytest.param(
            training.raw_to_submission,
            repaired("test", mark_missing("shelf_test", labelled=False)),
            id="own",
        ),
        pytest.param(
            training.score_raw_rows, f"test AS ({FILL_TEST_FROM_TRAIN})", id="saved"
        ),
    ],
)
def test_raw_table_predictions_match_reference(spark, odd_dir, query, repaired_test):
    ctes = f"WITH {repaired('train', mark_missing('shelf_train'))}, {repaired_test}"
    statements = [
        f"{ctes} FROM {encode_categories(split, 'train')} ORDER BY row_id"
        for split in ("train", "test")
    ]
    train_pdf, test_pdf = (
        run_sql(statement, odd_dir).to_pandas() for statement in statements
    )
    sample = Sample.of(train_pdf)
    raw_pdf = run_sql("FROM shelf_test ORDER BY row_id", odd_dir).to_pandas()
    expected = expected_prediction_rows(
        sample, test_pdf, *fit_tuned_model(sample, "ridge"), raw_pdf
    )
    assert_same_rows(query(spark, odd_dir), expected, 1e-8)


def test_streaming_ridge_matches_batch_ridge(spark, odd_dir, sample):
    weights, intercept = brute_force.ridge(sample.x, sample.y, 1)
    expected = [
        *zip(sample.features, sample.mean, sample.scale, weights),
        ("intercept", None, None, intercept),
    ]
    assert_same_rows(
        streams.stream_ridge_refit(spark, odd_dir),
        [(*row, len(sample.y)) for row in expected],
    )


def r2(residuals, y):
    return (
        1 - np.square(residuals).sum() / np.square(y - y.mean()).sum()
        if np.ptp(y)
        else float(not residuals.any())
    )


def ridge_residuals(sample, train_rows, held_out_rows):
    weights, intercept = brute_force.ridge(
        sample.x[train_rows], sample.y[train_rows], 1
    )
    return sample.x[held_out_rows] @ weights + intercept - sample.y[held_out_rows]


@pytest.mark.parametrize(
    ("family", "params", "sign", "expected"),
    [
        ("linreg", {}, 1, (0.3, 0.3, 0.0, 4.0)),
        ("linreg", {"nonnegative": True}, 1, (0.3, 0.3, 0.0, 4.0)),
        ("linreg", {"nonnegative": True}, -1, (0.0, 0.0, 0.0, -4.0)),
        ("ridge", {"alpha": 10.0}, 1, (0.15, 0.15, 0.0, 4.0)),
        ("ridge", {"alpha": 10.0, "fit_intercept": False}, 1, (0.15, 0.15, 0.0, 0.0)),
    ],
)
def test_collinear_features_share_weight_and_constant_features_get_zero(
    spark, family, params, sign, expected
):
    rows = [
        (x, float(x), x + 1e12, 0.1, sign * y)
        for x, y in enumerate([2.0, 4.0, 5.0, 4.0, 5.0])
    ]
    rows.append((9, float("inf"), 1.0, 1.0, 1.0))
    df = spark.createDataFrame(
        rows, "row_id long, x double, far double, c double, y double"
    )
    examples = Examples.prepare(df, Roles.of(df))
    model = FAMILIES[family].fit(examples, params)
    assert (
        *np.divide(model.weights, examples.scaler.scales),
        model.intercept,
    ) == pytest.approx(expected, abs=1e-4)
    assert model.weights[2] == 0
