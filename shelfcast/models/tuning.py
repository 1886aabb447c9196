"""Hyperparameter grid search and cross-validated model evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.examples import Examples
from shelfcast.models.family import ModelFamily, ParamGrid, Params
from shelfcast.operators.metrics import r_squared
from shelfcast.operators.splitting import VALIDATION_SHARE, SplitCounts
from shelfcast.sources.files import write_json
from shelfcast.sources.tables import create_local_table

TUNING_FOLDS = 10
REPORTING_FOLDS = 5


@dataclass(frozen=True)
class GridSearchResult:
    """The candidates of a grid search and each one's mean RMSE across folds."""

    family: ModelFamily
    candidates: Sequence[Params]
    mean_rmse: Sequence[float]

    @property
    def best_index(self) -> int:
        """The index of the first candidate within the tie tolerance of the lowest RMSE."""
        threshold = min(self.mean_rmse) * (1 + self.family.tie_tolerance)
        return next(
            index for index, rmse in enumerate(self.mean_rmse) if rmse <= threshold
        )

    @property
    def best(self) -> Params:
        """The hyperparameters of the best candidate."""
        return self.candidates[self.best_index]

    def _records(self) -> list[dict]:
        best_index = self.best_index
        return [
            {**params, "mean_rmse": rmse, "is_best": index == best_index}
            for index, (params, rmse) in enumerate(zip(self.candidates, self.mean_rmse))
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate with its hyperparameters, ``mean_rmse`` and ``is_best``."""
        rows = [record.values() for record in self._records()]
        return create_local_table(
            spark, rows, f"{self.family.schema}, mean_rmse double, is_best boolean"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the best hyperparameters and all evaluated candidates as JSON."""
        write_json(spark, f"{folder}/best_params.json", self.best)
        write_json(spark, f"{folder}/candidates.json", self._records())


def search_grid(
    family: ModelFamily,
    examples: Examples,
    grid: ParamGrid | None = None,
    validation_share: float = VALIDATION_SHARE,
    folds: int = TUNING_FOLDS,
    census: SplitCounts = SplitCounts(),
) -> GridSearchResult:
    """Cross-validate every candidate on the validation split of the examples.

    Tuning on a subset keeps the search affordable. The scaler is fitted on all rows and not refitted
    per fold, so the errors can rank candidates but are not true holdout estimates.
    Pass split counts precomputed for the same ``validation_share`` as ``census`` to avoid recounting.
    """
    candidates = family.candidates(grid)
    _, validation = examples.holdout(validation_share, digest_rows=census.digest_rows)
    cv_folds = validation.folds(folds, bucket_rows=census.held_bucket_rows)
    rmse = np.sqrt(family.fold_errors(cv_folds, candidates) / cv_folds.sizes)
    return GridSearchResult(family, candidates, rmse.mean(axis=1).tolist())


@dataclass(frozen=True)
class FoldScores:
    """The row count and out-of-fold RMSE and R2 of each fold."""

    rows: Sequence[int]
    rmse: Sequence[float]
    r2: Sequence[float]

    def summary(self) -> dict[str, float]:
        """Return the unweighted mean and population standard deviation of RMSE and R2."""
        return {
            "rmse_mean": float(np.mean(self.rmse)),
            "rmse_std": float(np.std(self.rmse)),
            "r2_mean": float(np.mean(self.r2)),
            "r2_std": float(np.std(self.r2)),
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per fold, with the summary statistics repeated on each row."""
        summary = self.summary()
        rows = [
            (fold, *scores, *summary.values())
            for fold, scores in enumerate(zip(self.rows, self.rmse, self.r2))
        ]
        metrics_schema = ", ".join(
            f"{name} double" for name in ["rmse", "r2", *summary]
        )
        return create_local_table(
            spark, rows, f"fold int, fold_rows bigint, {metrics_schema}"
        )


def cross_validate(
    family: ModelFamily,
    examples: Examples,
    params: Params | None = None,
    folds: int = REPORTING_FOLDS,
    census: SplitCounts = SplitCounts(),
) -> FoldScores:
    """Cross-validate one set of hyperparameters on all examples, computing RMSE and R2 from one fit per fold."""
    cv_folds = examples.folds(folds, bucket_rows=census.bucket_rows)
    errors = family.fold_errors(cv_folds, [family.settings(params)])[0]
    r2 = [
        r_squared(float(error), float(moments.scatter[-1, -1]))
        for error, moments in zip(errors, cv_folds.moments)
    ]
    return FoldScores(cv_folds.sizes, np.sqrt(errors / cv_folds.sizes).tolist(), r2)
