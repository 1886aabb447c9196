"""Queries for hyperparameter search and end-to-end training and scoring."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import map_jobs
from shelfcast.models.catalog import FAMILIES
from shelfcast.operators.profiling import union_splits
from shelfcast.plans.submission import (
    train_from_raw_table,
    score_csv_lines,
    score_raw_table,
    submit_parquet,
)
from shelfcast.plans.training import (
    Trainer,
    model_versions,
    publish_predictor,
    score_table,
    train_and_predict,
)
from shelfcast.sources.scratch import new_output_location
from shelfcast.sources.tables import read_table

# Reduced grids for routine runs of the two tree model families; the searches below use the full grids.
# Both forest candidates come from the full grid and use its learner, so the shallower is a truncation of the deeper.
REDUCED_GRIDS = {
    "rf": {
        **FAMILIES["rf"].grid,
        "n_estimators": [200],
        "max_depth": [10, 20],
        "min_samples_leaf": [4],
        "max_features": ["0.5"],
    },
    "hgb": {
        "learning_rate": [0.03],
        "max_iter": [300],
        "max_leaf_nodes": [31, 63],
        "patience": [None],
    },
}


def _run_grid_search(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    search_result = Trainer(
        read_table(spark, data_dir, "model_train"), model=model_name
    ).tune()
    with model_versions(
        spark, new_output_location(spark, "search"), model_name
    ).publish() as version_dir:
        search_result.save(spark, version_dir)
    return search_result.table(spark)


def _train_and_predict(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    train_df = read_table(spark, data_dir, "model_train")
    test_df = read_table(spark, data_dir, "model_test")
    run = train_and_predict(
        train_df,
        test_df,
        new_output_location(spark, "training"),
        model_name,
        grid=REDUCED_GRIDS.get(model_name),
    )
    return union_splits({split: run.predictions(split) for split in ("train", "test")})


def grid_search_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 16 ridge candidates by 10-fold cross-validation RMSE on the tuning set."""
    return _run_grid_search(spark, data_dir, "ridge")


def grid_search_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank least squares with and without an intercept and a sign constraint by 10-fold cross-validation RMSE."""
    return _run_grid_search(spark, data_dir, "linreg")


def grid_search_bayesian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 243 Bayesian ridge candidates by 10-fold cross-validation RMSE on the tuning set."""
    return _run_grid_search(spark, data_dir, "bayes")


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 144 random forest candidates by 10-fold cross-validation RMSE on the tuning set."""
    return _run_grid_search(spark, data_dir, "rf")


def grid_search_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 243 gradient boosting candidates by 10-fold cross-validation RMSE on the tuning set."""
    return _run_grid_search(spark, data_dir, "hgb")


def grid_search_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 150 support vector regression candidates by 10-fold cross-validation RMSE on the tuning set."""
    return _run_grid_search(spark, data_dir, "svr")


def train_predict_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from the tuned and refitted ridge model."""
    return _train_and_predict(spark, data_dir, "ridge")


def train_predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from the best of the four least-squares variants."""
    return _train_and_predict(spark, data_dir, "linreg")


def train_predict_bayesian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from Bayesian ridge with tuned priors."""
    return _train_and_predict(spark, data_dir, "bayes")


def train_predict_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from a random forest with tuned maximum depth."""
    return _train_and_predict(spark, data_dir, "rf")


def train_predict_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from gradient-boosted trees with a tuned maximum leaf count."""
    return _train_and_predict(spark, data_dir, "hgb")


def train_predict_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from support vector regression with tuned kernel and penalty."""
    return _train_and_predict(spark, data_dir, "svr")


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model family's best hyperparameters with their in-sample and 5-fold cross-validation metrics."""
    train_df = read_table(spark, data_dir, "model_train")
    output_path = new_output_location(spark, "training")

    def train_and_report(model_name: str) -> DataFrame:
        return train_and_predict(
            train_df, None, output_path, model_name, grid=REDUCED_GRIDS.get(model_name)
        ).report_table()

    return reduce(DataFrame.unionByName, map_jobs(spark, train_and_report, FAMILIES))


def raw_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw tables and return test sales predictions with their original identifiers."""
    train_path = f"{data_dir}/shelf_train.parquet"
    test_path = f"{data_dir}/shelf_test.parquet"
    return submit_parquet(
        spark, train_path, test_path, new_output_location(spark, "submission")
    ).predictions("test")


def score_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw test rows using only the imputation lookups, encodings and ridge model saved during training."""
    train_df = read_table(spark, data_dir, "shelf_train")
    test_df = read_table(spark, data_dir, "shelf_test")
    run_path = new_output_location(spark, "saved_run")
    train_from_raw_table(train_df, run_path, "ridge")
    return score_raw_table(
        test_df, run_path, "ridge", new_output_location(spark, "raw_scores")
    )


def score_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lines of the raw test CSV files using a saved run trained on the raw training table."""
    train_df = read_table(spark, data_dir, "shelf_train")
    lines_df = read_table(spark, data_dir, "csv_lines")
    run_path = new_output_location(spark, "saved_run")
    train_from_raw_table(train_df, run_path, "ridge")
    return score_csv_lines(
        lines_df, run_path, "ridge", new_output_location(spark, "csv_scores")
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test table in a separate job that uses only the saved ridge model."""
    models_path = new_output_location(spark, "models")
    publish_predictor(
        spark, Trainer(read_table(spark, data_dir, "model_train")).fit(), models_path
    )
    return score_table(
        read_table(spark, data_dir, "model_test"),
        models_path,
        "ridge",
        new_output_location(spark, "scores"),
    )
