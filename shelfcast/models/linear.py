"""Least squares, non-negative least squares, ridge and Bayesian ridge.

Spark aggregates the rows into moments in one pass. The rest is linear algebra on a matrix with one
row per feature, so a full grid search over ten folds needs only a single scan.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfcast.functions.sql_text import double_literal
from shelfcast.models.examples import FEATURES, PREDICTION, Examples, Folds
from shelfcast.models.family import ModelFamily, Params
from shelfcast.operators.moments import Moments
from shelfcast.sources.files import read_json, write_json

# Eigenvalues below this fraction of the largest one are treated as rounding noise.
RANK_TOLERANCE = 1e-12
# Small enough that it only selects the minimum-norm solution among equally good ones.
TIE_BREAK_PENALTY = 1e-10
# Evidence maximization stops once the L1 change in the weights falls below this value.
EVIDENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """Weights for the scaled features, an intercept, and any other fitted parameters."""

    weights: Sequence[float]
    intercept: float
    learned: Mapping[str, float] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column as a SQL expression, which also works on streaming DataFrames."""
        terms = [
            f"{FEATURES}[{index}] * {double_literal(weight)}"
            for index, weight in enumerate(self.weights)
        ]
        return df.withColumn(
            PREDICTION, expr(" + ".join([double_literal(self.intercept), *terms]))
        )

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared errors over the rows summarized by ``moments``."""
        coefficients = np.append(self.weights, -1.0)
        bias = coefficients @ moments.mean + self.intercept
        return (
            max(float(coefficients @ moments.scatter @ coefficients), 0.0)
            + moments.rows * float(bias) ** 2
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as JSON."""
        write_json(spark, f"{folder}/linear.json", asdict(self))


def _eigendecompose(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above the rank tolerance and their eigenvectors, ignoring constant features."""
    is_varying = np.diag(gram) > 0
    eigenvalues, reduced_eigenvectors = np.linalg.eigh(
        gram[np.ix_(is_varying, is_varying)]
    )
    is_significant = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0)
    eigenvectors = np.zeros((len(gram), is_significant.sum()))
    eigenvectors[is_varying] = reduced_eigenvectors[:, is_significant]
    return eigenvalues[is_significant], eigenvectors


@dataclass(frozen=True)
class NormalEquations:
    """A least-squares problem defined by moments, with an optional unpenalized intercept."""

    moments: Moments
    fit_intercept: bool = True

    @cached_property
    def products(self) -> np.ndarray:
        """The cross-product matrix of the features and the label, with the label last."""
        num_rows = self.moments.rows
        mean = self.moments.mean
        scatter = self.moments.scatter
        return (
            scatter if self.fit_intercept else scatter + num_rows * np.outer(mean, mean)
        )

    @cached_property
    def spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        """Eigenvalues and eigenvectors of the features' Gram matrix."""
        return _eigendecompose(self.products[:-1, :-1])

    def solve(self, penalty: float = 0.0) -> np.ndarray:
        """Return the minimum-norm weights that minimize squared error plus ``penalty`` times their squared L2 norm."""
        eigenvalues, eigenvectors = self.spectrum
        return eigenvectors @ (
            eigenvectors.T @ self.products[:-1, -1] / (eigenvalues + penalty)
        )

    def solve_nonnegative(self) -> np.ndarray:
        """Return the minimum-norm non-negative least-squares weights (Lawson and Hanson, 1974)."""
        gram = self.products[:-1, :-1]
        xty = self.products[:-1, -1]
        regularized_gram = gram + TIE_BREAK_PENALTY * np.diag(gram).max(
            initial=0
        ) * np.eye(len(xty))
        weights = np.zeros(len(xty))
        is_free = np.zeros(len(xty), bool)
        for _ in range(10 * len(xty)):
            negative_gradient = np.where(is_free, 0, xty - regularized_gram @ weights)
            if negative_gradient.max() <= 1e-14 * np.abs(xty).max():
                break
            is_free[negative_gradient.argmax()] = True
            while True:
                candidate = np.zeros(len(xty))
                candidate[is_free] = np.linalg.solve(
                    regularized_gram[np.ix_(is_free, is_free)], xty[is_free]
                )
                infeasible = np.flatnonzero(candidate < 0)
                if not len(infeasible):
                    break
                step_sizes = weights[infeasible] / (
                    weights[infeasible] - candidate[infeasible]
                )
                weights += step_sizes.min() * (candidate - weights)
                is_free[infeasible[step_sizes.argmin()]] = False
            weights = candidate
        # Solve again for the final set of free weights, without the tie-break penalty.
        eigenvalues, eigenvectors = _eigendecompose(gram * np.outer(is_free, is_free))
        return np.maximum(eigenvectors @ (eigenvectors.T @ xty / eigenvalues), 0.0)

    def model(self, weights: np.ndarray, **learned: float) -> LinearModel:
        """Build a model from the weights and compute the matching intercept."""
        mean = self.moments.mean
        intercept = float(mean[-1] - weights @ mean[:-1]) if self.fit_intercept else 0.0
        return LinearModel((weights + 0.0).tolist(), intercept, learned)


class LinearFamily(ModelFamily):
    """Base class for model families that can be fitted from moments alone."""

    @abstractmethod
    def solve(self, problem: NormalEquations, params: Params) -> LinearModel:
        """Solve the normal equations and return the fitted model."""

    def fit_moments(
        self, moments: Moments, params: Params | None = None
    ) -> LinearModel:
        """Fit a model from the moments of the scaled features and the label."""
        params = self.settings(params)
        return self.solve(
            NormalEquations(moments, params.get("fit_intercept", True)), params
        )

    def _fit(self, examples: Examples, params: Params) -> LinearModel:
        return self.fit_moments(examples.moments, params)

    def fold_errors(self, folds: Folds, candidates: Sequence[Params]) -> np.ndarray:
        errors = np.empty((len(candidates), folds.count))
        for fold, validation_moments in enumerate(folds.moments):
            train_moments = folds.moments_without(fold)
            problems = {
                intercept: NormalEquations(train_moments, intercept)
                for intercept in (True, False)
            }
            for index, params in enumerate(candidates):
                model = self.solve(problems[params.get("fit_intercept", True)], params)
                errors[index, fold] = model.squared_error(validation_moments)
        return errors

    def load(self, spark: SparkSession, folder: str) -> LinearModel:
        return LinearModel(**read_json(spark, f"{folder}/linear.json"))


class LeastSquares(LinearFamily):
    """Ordinary least squares, optionally constrained to non-negative weights."""

    name = "linreg"
    defaults = {"fit_intercept": True, "nonnegative": False}
    grid = {"fit_intercept": [True, False], "nonnegative": [False, True]}
    schema = "fit_intercept boolean, nonnegative boolean"
    tie_tolerance = 1e-12

    def solve(self, problem: NormalEquations, params: Params) -> LinearModel:
        return problem.model(
            problem.solve_nonnegative() if params["nonnegative"] else problem.solve()
        )


class Ridge(LinearFamily):
    """Ridge regression: minimizes the sum of squared errors plus ``alpha`` times the sum of squared weights."""

    name = "ridge"
    defaults = {"alpha": 1.0, "fit_intercept": True}
    grid = {
        "alpha": [0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0],
        "fit_intercept": [True, False],
    }
    schema = "alpha double, fit_intercept boolean"

    def solve(self, problem: NormalEquations, params: Params) -> LinearModel:
        return problem.model(problem.solve(params["alpha"]))


class BayesianRidge(LinearFamily):
    """Ridge regression with noise and weight precisions chosen by evidence maximization (MacKay, 1992).

    ``alpha_1`` and ``alpha_2`` are the shape and rate of the Gamma prior on the noise precision;
    ``lambda_1`` and ``lambda_2`` are the shape and rate of the Gamma prior on the weight precision.
    """

    name = "bayes"
    priors = ("alpha_1", "alpha_2", "lambda_1", "lambda_2")
    defaults = {**dict.fromkeys(priors, 1e-6), "max_iter": 300}
    grid = {**dict.fromkeys(priors, [1e-6, 1e-5, 1e-4]), "max_iter": [300, 600, 1000]}
    schema = (
        "alpha_1 double, alpha_2 double, lambda_1 double, lambda_2 double, max_iter int"
    )

    def solve(self, problem: NormalEquations, params: Params) -> LinearModel:
        moments, (eigenvalues, _) = problem.moments, problem.spectrum
        noise_precision = 1 / (moments.scatter[-1, -1] / moments.rows or 1.0)
        weight_precision = 1.0
        previous_weights = None
        for _ in range(params["max_iter"]):
            weights = problem.solve(weight_precision / noise_precision)
            effective_dof = np.sum(
                noise_precision
                * eigenvalues
                / (weight_precision + noise_precision * eigenvalues)
            )
            sse = problem.model(weights).squared_error(moments)
            weight_precision = (effective_dof + 2 * params["lambda_1"]) / (
                weights @ weights + 2 * params["lambda_2"]
            )
            noise_precision = (moments.rows - effective_dof + 2 * params["alpha_1"]) / (
                sse + 2 * params["alpha_2"]
            )
            if (
                previous_weights is not None
                and np.abs(weights - previous_weights).sum() < EVIDENCE_TOLERANCE
            ):
                break
            previous_weights = weights
        return problem.model(
            problem.solve(weight_precision / noise_precision),
            noise_precision=float(noise_precision),
            weight_precision=float(weight_precision),
        )
