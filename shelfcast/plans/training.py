"""Training job: scale, tune, refit, evaluate, and predict both splits.

Each run is published under ``<location>/<model name>`` as a folder containing::

    about.json, features.json, scaler.json, params.json, model/   artifacts required for scoring
    best_params.json, candidates.json                             grid search results
    metrics.json                                                  in-sample and five-fold CV metrics
    rankings.json                                                 feature rankings (optional)
    unusable/train, unusable/test                                 rows excluded from fitting or scoring, with reasons
    train_predictions/, test_predictions/                         CSV: identifiers and prediction
    scored/                                                       Parquet: predictions with row IDs
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.concurrency import map_jobs, run_jobs
from shelfcast.functions.missing import all_finite
from shelfcast.models.catalog import Predictor, get_family
from shelfcast.models.examples import PREDICTION, Examples
from shelfcast.models.family import ParamGrid, Params
from shelfcast.models.roles import Roles
from shelfcast.models.tuning import (
    FoldScores,
    GridSearchResult,
    cross_validate,
    search_grid,
)
from shelfcast.operators.metrics import regression_errors
from shelfcast.operators.splitting import (
    VALIDATION_SHARE,
    SplitCounts,
    compute_split_counts,
)
from shelfcast.plans import retail, selection
from shelfcast.sources.csv_lines import TEST, TRAIN
from shelfcast.sources.csv_tables import read_plain_csv, write_csv
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.tables import ROW_ID
from shelfcast.sources.versions import Versions


class Trainer:
    """Step-by-step training API. Use ``train_and_predict`` to run the full pipeline."""

    def __init__(
        self,
        train: DataFrame,
        test: DataFrame | None = None,
        model: str = "ridge",
        identifiers: Sequence[str] = retail.IDENTIFIERS,
    ):
        self.family = get_family(model)
        self.roles = Roles.of(train, test, identifiers)
        self.train = train
        self.census = SplitCounts()
        self.search: GridSearchResult | None = None

    @cached_property
    def examples(self) -> Examples:
        """The valid training rows, with scaled features."""
        return Examples.prepare(self.train, self.roles)

    def rank_features(self, select: bool = False) -> DataFrame:
        """Return the four feature rankings. If ``select`` is set, restrict later steps to the features they list."""
        rankings = selection.rank_features(self.train, self.roles)
        if select:
            self.roles = replace(
                self.roles, features=selection.selected_features(rankings, self.roles)
            )
            vars(self).pop("examples", None)
            self.search = None
        return rankings

    def tune(
        self, grid: ParamGrid | None = None, validation_share: float = VALIDATION_SHARE
    ) -> GridSearchResult:
        """Run a cross-validated grid search on the validation subset, using the model family's grid by default."""
        self.census = compute_split_counts(
            self.examples.table, self.examples.rows, validation_share
        )
        self.search = search_grid(
            self.family, self.examples, grid, validation_share, census=self.census
        )
        return self.search

    def _best(self) -> Params:
        if self.search is None:
            raise RuntimeError("Call tune() first: there are no best settings yet")
        return self.search.best

    def fit(self, params: Params | None = None) -> Predictor:
        """Fit a model on all valid rows with the given hyperparameters."""
        params = self.family.settings(params)
        return Predictor(
            self.family,
            self.roles,
            self.examples.scaler,
            params,
            self.family.fit(self.examples, params),
        )

    def refit(self) -> Predictor:
        """Fit a model on all valid rows with the best hyperparameters."""
        return self.fit(self._best())

    def cross_validate(self) -> FoldScores:
        """Run five-fold cross-validation on all valid rows with the best hyperparameters."""
        return cross_validate(
            self.family, self.examples, self._best(), census=self.census
        )


def in_sample_metrics(scored: DataFrame, target: str) -> DataFrame:
    """Return one row of ``n``, ``r2``, ``rmse`` and ``mae``, computed over rows with a finite target and prediction."""
    valid_df = scored.filter(all_finite([target, PREDICTION]))
    return regression_errors(valid_df, col(target), col(PREDICTION)).select(
        "n", "r2", "rmse", "mae"
    )


def write_predictions(scored: DataFrame, roles: Roles, folder: str) -> None:
    """Write identifiers and predictions as CSV, aliasing the prediction to the target column name."""
    write_csv(
        scored.select(*roles.identifiers, col(PREDICTION).alias(roles.target)), folder
    )


@dataclass(frozen=True)
class TrainingRun:
    """Handle to the saved outputs of a training run."""

    spark: SparkSession
    folder: str
    roles: Roles

    def predictions(self, split: str) -> DataFrame:
        """Return a split's row IDs, identifiers and predictions, the last aliased to the target column name."""
        scored = self.spark.read.parquet(f"{self.folder}/scored/{split}")
        return scored.select(
            ROW_ID, *self.roles.identifiers, col(PREDICTION).alias(self.roles.target)
        )

    def report(self) -> dict:
        """Return the best hyperparameters and the evaluation metrics."""
        return {
            name: read_json(self.spark, f"{self.folder}/{name}.json")
            for name in ("best_params", "metrics")
        }

    def report_table(self) -> DataFrame:
        """Return the report as one row per fold, with the best values of the tuned hyperparameters as JSON."""
        metadata, candidates = (
            read_json(self.spark, f"{self.folder}/{name}.json")
            for name in ("about", "candidates")
        )
        best_params, metrics = self.report().values()
        tuned_params = {
            name: best_params[name] for name in get_family(metadata["family"]).grid
        }
        folds_df = FoldScores(**metrics["folds"]).table(self.spark)
        train_metrics = metrics["in_sample"]
        return folds_df.select(
            lit(metadata["family"]).alias("family"),
            "fold",
            lit(len(candidates)).alias("candidates"),
            lit(json.dumps(tuned_params)).alias("best_params"),
            lit(train_metrics["n"]).cast("bigint").alias("n"),
            *(
                lit(train_metrics[name]).cast("double").alias(f"train_{name}")
                for name in ("r2", "rmse", "mae")
            ),
            *folds_df.drop("fold").columns,
        )


def model_versions(spark: SparkSession, location: str, model: str) -> Versions:
    """Return the version store for a model family."""
    return Versions(spark, f"{location}/{get_family(model).name}")


def _restore_identifiers(
    original: DataFrame, scored: DataFrame, roles: Roles
) -> DataFrame:
    identifiers = original.select(ROW_ID, *roles.identifiers)
    return (
        scored.drop(*roles.identifiers)
        .join(identifiers, ROW_ID)
        .select(*scored.columns)
    )


def _predict_splits(
    predictor: Predictor,
    tables: Mapping[str, DataFrame],
    originals: Mapping[str, DataFrame],
    folder: str,
) -> dict:
    """Return the in-sample metrics. If there is a test table, also write both splits' predictions."""
    roles = predictor.roles

    def predict_split(split: str) -> DataFrame:
        scored = predictor.predict(
            tables[split], keep=[roles.target] if split == TRAIN else []
        )
        if TEST not in tables:
            return scored
        if split in originals:
            scored = _restore_identifiers(originals[split], scored, roles)
        materialized_df = materialize(scored, f"{folder}/scored/{split}")
        write_predictions(materialized_df, roles, f"{folder}/{split}_predictions")
        return materialized_df

    scored_by_split = dict(
        zip(tables, map_jobs(tables[TRAIN].sparkSession, predict_split, tables))
    )
    return in_sample_metrics(scored_by_split[TRAIN], roles.target).first().asDict()


def train_and_predict(
    train: DataFrame,
    test: DataFrame | None,
    location: str,
    model: str = "ridge",
    validation_share: float = VALIDATION_SHARE,
    *,
    grid: ParamGrid | None = None,
    identifiers: Sequence[str] = retail.IDENTIFIERS,
    rank_features: bool = False,
    select_features: bool = False,
    originals: Mapping[str, DataFrame] | None = None,
) -> TrainingRun:
    """Run the full training job on all-numeric tables and publish the outputs as a single version.

    Without a ``test`` table, the model is saved and evaluated but no predictions are written.
    ``rank_features`` writes the four rankings and keeps all features; ``select_features`` also
    restricts training to the union of the features they list. ``originals`` maps each split to a
    table whose identifiers replace the encoded ones in the output.
    """
    spark = train.sparkSession
    trainer = Trainer(train, test, model, identifiers)
    tables = {TRAIN: train} | ({} if test is None else {TEST: test})
    with model_versions(spark, location, model).publish() as folder, scratch_scope(
        spark
    ):

        def write_invalid_rows(split: str) -> None:
            trainer.roles.unusable(tables[split]).write.parquet(
                f"{folder}/unusable/{split}"
            )

        def refit_and_predict() -> dict:
            predictor = trainer.refit()
            return run_jobs(
                spark,
                lambda: _predict_splits(predictor, tables, originals or {}, folder),
                lambda: predictor.save(spark, folder),
            )[0]

        if rank_features or select_features:
            rankings = trainer.rank_features(select=select_features).orderBy(
                "method", "rank"
            )
            write_json(
                spark,
                f"{folder}/rankings.json",
                [row.asDict() for row in rankings.collect()],
            )
        search_result, _ = run_jobs(
            spark,
            lambda: trainer.tune(grid, validation_share),
            lambda: map_jobs(spark, write_invalid_rows, tables),
        )
        search_result.save(spark, folder)
        train_metrics, fold_scores = run_jobs(
            spark, refit_and_predict, trainer.cross_validate
        )
        metrics = {
            "in_sample": train_metrics,
            "five_fold": fold_scores.summary(),
            "folds": vars(fold_scores),
        }
        write_json(spark, f"{folder}/metrics.json", metrics)
    return TrainingRun(spark, folder, trainer.roles)


def train_from_csv(
    spark: SparkSession,
    train_source: str,
    test_source: str,
    location: str,
    model: str = "ridge",
    validation_share: float = VALIDATION_SHARE,
    **options,
) -> TrainingRun:
    """Run ``train_and_predict`` on numeric train and test CSV tables loaded with ``read_plain_csv``."""
    get_family(model)
    with scratch_scope(spark):
        train, test = map_jobs(
            spark,
            lambda source: read_plain_csv(spark, source),
            [train_source, test_source],
        )
        return train_and_predict(
            train, test, location, model, validation_share, **options
        )


def publish_predictor(spark: SparkSession, predictor: Predictor, location: str) -> None:
    """Publish a predictor under its model family's name, superseding the previous version."""
    with model_versions(spark, location, predictor.family.name).publish() as folder:
        predictor.save(spark, folder)


def load_predictor(spark: SparkSession, location: str, model: str) -> Predictor:
    """Load the latest published predictor for a model family."""
    return Predictor.load(spark, model_versions(spark, location, model).latest())


def predict_and_write(
    predictor: Predictor,
    table: DataFrame,
    folder: str,
    original: DataFrame | None = None,
) -> DataFrame:
    """Score a table and write the predictions as CSV, using the identifiers from ``original`` if provided."""
    scored = predictor.predict(table)
    scored = materialize(
        scored
        if original is None
        else _restore_identifiers(original, scored, predictor.roles)
    )
    write_predictions(scored, predictor.roles, folder)
    return scored.withColumnRenamed(PREDICTION, predictor.roles.target)


def score_table(
    table: DataFrame,
    model_location: str,
    model: str,
    location: str,
    original: DataFrame | None = None,
) -> DataFrame:
    """Score a table using only saved model artifacts, and publish the output of ``predict_and_write``."""
    predictor = load_predictor(table.sparkSession, model_location, model)
    with Versions(table.sparkSession, location).publish() as folder:
        return predict_and_write(predictor, table, folder, original)
