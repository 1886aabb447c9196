"""Common interfaces for regression models."""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.examples import Examples, Folds

Params = Mapping[str, Any]
ParamGrid = Mapping[str, Sequence]


class Model(Protocol):
    """A model fitted on scaled features."""

    def predict(self, table: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. The input must have a unique row ID and ``features``."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""


class ModelFamily(ABC):
    """Base class for a model type: its hyperparameters, training, and batch cross-validation of candidates."""

    name: ClassVar[str]
    # Default hyperparameters, the search grid, and the DDL schema of the hyperparameter columns.
    defaults: ClassVar[Params]
    grid: ClassVar[ParamGrid]
    schema: ClassVar[str]
    # Relative tolerance within which mean errors count as tied in a grid search.
    tie_tolerance: ClassVar[float] = 0.0

    def settings(self, params: Params | None = None) -> dict:
        """Return the default hyperparameters, overridden by ``params``."""
        unknown_keys = set(params or {}) - set(self.defaults)
        if unknown_keys:
            raise ValueError(
                f"{self.name} has no setting {', '.join(sorted(unknown_keys))}"
            )
        return {**self.defaults, **(params or {})}

    def candidates(self, grid: ParamGrid | None = None) -> list[dict]:
        """Return every combination in the grid, with the last hyperparameter varying fastest."""
        grid = self.grid if grid is None else grid
        return [
            self.settings(dict(zip(grid, values)))
            for values in itertools.product(*grid.values())
        ]

    def fit(self, examples: Examples, params: Params | None = None) -> Model:
        """Fit one model on all examples."""
        if not examples.rows:
            raise ValueError("There are no usable rows to fit")
        return self._fit(examples, self.settings(params))

    @abstractmethod
    def _fit(self, examples: Examples, params: Params) -> Model:
        """Fit a model, given a complete set of hyperparameters and at least one row."""

    @abstractmethod
    def fold_errors(self, folds: Folds, candidates: Sequence[Params]) -> np.ndarray:
        """Return the sum of squared errors per candidate and held-out fold, training on the other folds."""

    @abstractmethod
    def load(self, spark: SparkSession, folder: str) -> Model:
        """Load a saved model from ``folder``."""
