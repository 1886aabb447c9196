"""Support vector regression, solved in the primal by iterating over cached blocks of rows.

The objective is half the squared L2 norm of the weights plus C times the summed epsilon-insensitive
loss. The dual problem would need the full kernel matrix. Instead the model is linear in an explicit
feature map (``kernel_maps``), and every row contributes to the loss.

Each pass aggregates the losses and gradients of all candidates and folds at once. The mapped features
are recomputed block by block, since storing them would multiply the table's size.

Passes over a large table are expensive, so a pilot fit on a subsample provides a warm start and a
curvature estimate. The final optimisation still runs on all rows, to the same tolerance.
"""

import math
import warnings
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.examples import (
    BLOCK_ROWS,
    FEATURES,
    FOLD,
    LABEL,
    NO_FOLD,
    Examples,
    Folds,
    predict_by_block,
)
from shelfcast.models.family import ModelFamily, Params
from shelfcast.models.kernel_maps import KERNELS, KernelMap, TabulatedRbfMap
from shelfcast.models.quasi_newton import minimize
from shelfcast.operators.blocks import as_matrix, map_batches, tree_merge
from shelfcast.operators.moments import combine
from shelfcast.operators.splitting import SEED
from shelfcast.sources.files import read_json, write_json

PARTITION_ROWS = 500
# Width of the Huber smoothing at the hinge points of the loss, as a fraction of the typical error.
SMOOTHING = 0.02
MAX_REFINEMENTS = 12
# Rows are mapped and scored in chunks of about this many values, so that they fit in the CPU cache.
CACHED_VALUES = 2**17
# For larger tables, the Gram matrix of the Fourier features is estimated from a sketch with this many rows.
SKETCH_ROWS = 2**16
# Gram matrices are expensive to compute and merge, so input or sketch rows are processed in batches of this size.
PRODUCT_ROWS = 2048
# Approximate sample size of a pilot fit. It only pays off if the table is at least MIN_PILOT_STRIDE times larger.
PILOT_ROWS = 2**17
MIN_PILOT_STRIDE = 8
# The loss has curvature only at its hinge points; this fraction of the rows is treated as near them.
NEAR_SHARE = 0.2


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit before converging."""


@dataclass(frozen=True)
class KernelModel:
    """A linear model over the mapped features, with an intercept."""

    kernel_map: KernelMap
    weights: np.ndarray
    intercept: float
    converged: bool

    def predict(self, table: DataFrame) -> DataFrame:
        """Add the ``prediction`` column without a shuffle."""
        kernel_map = self.kernel_map
        weights = self.weights
        intercept = self.intercept

        def predict_block(rows: np.ndarray) -> np.ndarray:
            chunks = _chunk_slices(
                len(rows), math.ceil(CACHED_VALUES / (4 * len(weights)))
            )
            sums = [
                (kernel_map.row_by_row(rows[chunk]) * weights).sum(axis=1)
                for chunk in chunks
            ]
            return np.concatenate(sums) + intercept

        return predict_by_block(table, predict_block)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as JSON."""
        serialized = {
            "kernel_map": self.kernel_map.to_json(),
            "weights": self.weights.tolist(),
        }
        write_json(spark, f"{folder}/kernel.json", {**vars(self), **serialized})


class _Problem(NamedTuple):
    """The hyperparameters of one model, to be trained on all rows outside ``fold``."""

    kernel: str
    gamma: float
    components: int
    c: float
    epsilon: float
    fold: int = NO_FOLD

    @property
    def map_settings(self) -> tuple:
        return self.kernel, self.gamma, self.components


class _Evaluation(NamedTuple):
    value: float
    gradient: np.ndarray
    scale: float
    capped_loss: float
    held_out_error: float


def _chunk_slices(rows: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, rows, size))


def _hinge_distances(
    weights: np.ndarray,
    intercept: float,
    epsilon: float,
    values: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the distance from each row's residual to the nearest hinge point of the loss."""
    return np.abs(
        np.abs(labels - intercept - values @ weights.astype(values.dtype)) - epsilon
    )


class _Guide(NamedTuple):
    """A pilot model. ``reach`` is the residual scale extrapolated from the residual density near the hinge points."""

    model: KernelModel
    epsilon: float
    reach: float

    @classmethod
    def of(cls, model: KernelModel, epsilon: float, blocks: RDD) -> "_Guide":
        distances = partial(_hinge_distances, model.weights, model.intercept, epsilon)
        quantiles = blocks.map(
            lambda block: np.quantile(
                distances(model.kernel_map(block[0]), block[1]), NEAR_SHARE
            )
        )
        return cls(model, epsilon, quantiles.mean() / NEAR_SHARE)


def _sketch_block(
    kernel_map: Callable,
    block: tuple,
    together: int,
    rng: np.random.Generator,
    distances: Callable | None,
) -> tuple:
    """Return a block's row count, means, label scatter and a sketch of its centred mapped features.

    Each sketch row sums ``together`` rows with random signs, which approximately preserves the Gram matrix
    (Clarkson and Woodruff, 2013). With ``distances``, only the features of the rows nearest the hinge points
    are used, rescaled to represent the whole block.
    """
    values, labels = kernel_map(block[0]), block[1] - block[1][0]
    if distances:
        values = values[
            distances(values, block[1]).argsort(kind="stable")[
                : math.ceil(NEAR_SHARE * len(labels))
            ]
        ]
    # Subtract the first row before the mean so that constant columns become exactly zero.
    centred = values - values[0]
    mean = centred.mean(axis=0)
    centred -= mean
    if distances:
        centred *= math.sqrt(len(labels) / len(values))
        together = math.ceil(together * NEAR_SHARE)
    if together > 1:
        centred *= rng.choice(np.float32([-1, 1]), (len(values), 1))
        centred = np.array(
            [
                centred[chunk].sum(axis=0)
                for chunk in _chunk_slices(len(values), together)
            ],
            float,
        )
    means = np.append(values[0] + mean, block[1][0] + labels.mean())
    return len(labels), means, len(labels) * labels.var(), centred


def _summarize_mapped(
    kernel_map: Callable,
    together: int,
    partition: int,
    blocks: Iterable[tuple],
    distances: Callable | None = None,
) -> list[tuple]:
    """Return the row count, means and scatter matrix of a partition's mapped features and labels.

    Feature-label cross terms are left at zero.
    """
    rng = np.random.default_rng([SEED, partition])

    def summarize(sketches: Sequence[tuple]) -> tuple:
        row_counts, means, label_scatters, centred = zip(*sketches)
        mean = means[0] + np.average(means - means[0], axis=0, weights=row_counts)
        mean_offsets = np.sqrt(row_counts)[:, None] * (means - mean)
        stacked = np.vstack([*centred, mean_offsets[:, :-1]])
        scatter = np.pad(stacked.T @ stacked, (0, 1))
        scatter[-1, -1] = (
            sum(label_scatters) + mean_offsets[:, -1] @ mean_offsets[:, -1]
        )
        return sum(row_counts), mean, scatter

    sketches = (
        _sketch_block(kernel_map, block, together, rng, distances) for block in blocks
    )
    sketch_batches = batched(sketches, PRODUCT_ROWS // math.ceil(BLOCK_ROWS / together))
    return [reduce(combine, map(summarize, sketch_batches), (0, None, None))]


class _DecorrelatedBasis:
    """An orthonormal basis that decorrelates the mapped features and preserves the norm of the weights.

    A point is the weights in this basis followed by the mean prediction. The Hessian of the loss is
    nearly diagonal here, which lets a fit converge in a few dozen passes. The basis only preconditions
    the optimiser and does not change the optimum, so it can be estimated from a sketch of the rows.
    With a ``guide`` it is estimated from the rows near the hinge points, which needs even fewer passes.
    """

    def __init__(
        self, kernel_map: KernelMap, blocks: RDD, rows: int, guide: _Guide | None = None
    ):
        sketch_factor = (
            math.ceil(rows / SKETCH_ROWS) if kernel_map.kernel == "rbf" else 1
        )
        self.kernel_map = kernel_map
        self.pass_map = TabulatedRbfMap(kernel_map) if sketch_factor > 1 else kernel_map
        self.guide, distances = guide, None
        if guide:
            distances = partial(
                _hinge_distances,
                self._weights(guide.model),
                guide.model.intercept,
                guide.epsilon,
            )
        summarize = partial(
            _summarize_mapped, self.pass_map, sketch_factor, distances=distances
        )
        self.rows, mean, scatter = tree_merge(
            blocks.mapPartitionsWithIndex(summarize), combine
        )
        self.centre, self.label_mean = mean[:-1], mean[-1]
        self.label_spread = np.sqrt(scatter[-1, -1] / self.rows) or 1.0
        eigenvalues, self.to_weights = np.linalg.eigh(scatter[:-1, :-1])
        self.spreads = np.append(np.maximum(eigenvalues, 0), self.rows)

    def _weights(self, model: KernelModel) -> np.ndarray:
        return (
            model.weights
            if self.pass_map is self.kernel_map
            else self.pass_map.paired(model.weights)
        )

    def point(self, model: KernelModel) -> np.ndarray:
        weights = self._weights(model)
        return np.append(
            weights @ self.to_weights, model.intercept + self.centre @ weights
        )

    def model(self, point: np.ndarray, converged: bool) -> KernelModel:
        weights = self.to_weights @ point[:-1]
        intercept = float(point[-1] - self.centre @ weights)
        if self.pass_map is not self.kernel_map:
            weights = self.pass_map.unpaired(weights)
        return KernelModel(self.kernel_map, weights, intercept, converged)


def _optimize(
    basis: _DecorrelatedBasis, problem: _Problem, warm_start: KernelModel | None
) -> Generator:
    """Fit one problem, yielding (point, smoothing width) and receiving (gradient, loss, capped loss, held-out error).

    If most errors are far smaller than assumed, optimisation continues with a narrower smoothing width.
    This check and the stopping criterion use losses capped at the assumed error, to be robust to outliers.
    """
    l2_mask = np.append(np.ones(len(basis.spreads) - 1), 0.0)
    point, typical_error = (
        basis.point(warm_start) if warm_start else (1 - l2_mask) * basis.label_mean
    ), basis.label_spread

    def evaluate(x: np.ndarray) -> Generator:
        loss_gradient, loss, capped, held_out_error = yield x, SMOOTHING * typical_error
        penalty = l2_mask @ np.square(x) / 2
        gradient = l2_mask * x + problem.c * loss_gradient
        return _Evaluation(
            penalty + problem.c * loss,
            gradient,
            penalty + problem.c * capped,
            capped,
            held_out_error,
        )

    for _ in range(MAX_REFINEMENTS):
        scale = (
            np.clip(basis.guide.reach, SMOOTHING * typical_error, typical_error)
            if basis.guide
            else typical_error
        )
        curvature = l2_mask + problem.c * basis.spreads / scale
        point, result, converged = yield from minimize(evaluate, point, 1 / curvature)
        if (
            not result.capped_loss
            or result.capped_loss / basis.rows > typical_error / 8
        ):
            break
        typical_error = max(result.capped_loss / basis.rows, typical_error / 64)
    return basis.model(point, converged), result.held_out_error


def _errors_to_gradients(
    errors: np.ndarray, held_out: np.ndarray, epsilons: np.ndarray, widths: np.ndarray
) -> list:
    """Overwrite ``errors`` in place with the loss derivatives.

    Return the per-model sums of the derivatives, losses, capped losses and squared held-out errors.
    """
    held_out_errors = errors * held_out
    excess = np.abs(errors)
    excess -= epsilons
    excess *= (excess > 0) & ~held_out
    abs_derivatives = np.minimum(excess, widths)
    excess -= abs_derivatives / 2
    abs_derivatives /= widths
    losses = np.multiply(excess, abs_derivatives, out=excess)
    np.copysign(abs_derivatives, errors, out=errors)
    capped = np.minimum(losses, widths / SMOOTHING, out=abs_derivatives)
    return [
        terms.sum(axis=0)
        for terms in (
            errors,
            losses,
            capped,
            np.square(held_out_errors, out=held_out_errors),
        )
    ]


def _gradients(
    derivatives: np.ndarray, values: np.ndarray, held_out_folds: np.ndarray
) -> np.ndarray:
    """Compute ``derivatives.T @ values``.

    Models of the same fold have equal derivatives on most rows, so those rows are multiplied once per fold.
    """
    if min(values.shape[1], len(held_out_folds)) <= 2 * len(set(held_out_folds)):
        return derivatives.T @ values
    _, reference_models, fold_index = np.unique(
        held_out_folds, return_index=True, return_inverse=True
    )
    deltas = derivatives - derivatives.take(reference_models[fold_index], axis=1)
    has_delta = deltas.any(axis=1)
    return (derivatives[:, reference_models].T @ values)[fold_index] + deltas[
        has_delta
    ].T @ values[has_delta]


def _block_gradients_and_losses(block: tuple, request: tuple) -> np.ndarray:
    """Return one column per model: weight and intercept gradients, loss, capped loss and held-out error."""
    features, labels, folds = block
    kernel_map, weights, intercepts, epsilons, widths, held_out_folds = request
    gradients = 0
    metrics = np.zeros((4, len(intercepts)))
    # Feature mapping dominates with few models; with many, matrix products dominate and benefit from larger chunks.
    chunk_size = max(
        CACHED_VALUES // sum(weights.shape), min(len(weights), 8 * len(intercepts))
    )
    for chunk in _chunk_slices(len(labels), chunk_size):
        values = kernel_map(features[chunk])
        held_out = folds[chunk, None] == held_out_folds
        weights = weights.astype(values.dtype, copy=False)
        errors = values @ weights + intercepts
        errors -= labels[chunk, None]
        for subchunk in _chunk_slices(
            len(errors), max(1, CACHED_VALUES // (8 * len(intercepts)))
        ):
            metrics += _errors_to_gradients(
                errors[subchunk], held_out[subchunk], epsilons, widths
            )
        gradients += _gradients(
            errors.astype(values.dtype, copy=False), values, held_out_folds
        )
    return np.vstack([gradients.T, metrics])


def _evaluate_all(blocks: RDD, bases: dict, asked: dict) -> dict:
    """Evaluate the points requested by all active optimisers in a single pass."""
    groups = {
        key: [problem for problem in asked if problem.map_settings == key]
        for key in bases
    }
    groups = {key: problems for key, problems in groups.items() if problems}
    requests = []
    for key, problems in groups.items():
        basis = bases[key]
        points = np.column_stack([asked[problem][0] for problem in problems])
        weights = basis.to_weights @ points[:-1]
        settings = np.array(
            [(problem.epsilon, asked[problem][1], problem.fold) for problem in problems]
        ).T
        requests.append(
            (basis.pass_map, weights, points[-1] - basis.centre @ weights, *settings)
        )
    totals = tree_merge(
        blocks.map(
            lambda block: [
                _block_gradients_and_losses(block, request) for request in requests
            ]
        ),
        lambda left, right: [a + b for a, b in zip(left, right)],
    )
    evaluations = {}
    for (key, problems), sums in zip(groups.items(), totals):
        basis, (intercept_grads, *metrics) = bases[key], sums[-4:]
        grads = np.vstack(
            [
                basis.to_weights.T
                @ (sums[:-4] - np.outer(basis.centre, intercept_grads)),
                intercept_grads,
            ]
        )
        evaluations.update(zip(problems, zip(grads.T, *metrics)))
    return evaluations


def _cached_blocks(examples: Examples) -> RDD:
    """Cache the examples as (features, labels, folds) arrays. Lost partitions are recomputed from the table."""

    def to_blocks(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                chunk = batch[start : start + BLOCK_ROWS]
                yield as_matrix(chunk[FEATURES]), chunk[LABEL].to_numpy(), chunk[
                    FOLD
                ].to_numpy()

    return map_batches(examples.for_many_passes(PARTITION_ROWS), to_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _run_optimizers(
    blocks: RDD, bases: dict, problems: Sequence[_Problem], warm_starts: dict
) -> dict:
    """Run all optimisers over shared passes and return each problem's model and held-out squared error."""
    optimizers = {
        problem: _optimize(
            bases[problem.map_settings], problem, warm_starts.get(problem)
        )
        for problem in problems
    }
    evaluations = dict.fromkeys(optimizers)
    solutions = {}
    while True:
        pending = {}
        for problem, evaluation in evaluations.items():
            try:
                pending[problem] = optimizers[problem].send(evaluation)
            except StopIteration as stop:
                solutions[problem] = stop.value
        if not pending:
            return solutions
        evaluations = _evaluate_all(blocks, bases, pending)


def _subsample_blocks(stride: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Sample one in every ``stride`` rows of a partition and regroup them into blocks of the usual size."""
    samples = (
        [array[-i * BLOCK_ROWS % stride :: stride].copy() for array in block]
        for i, block in enumerate(blocks)
    )
    return (
        tuple(map(np.concatenate, zip(*batch))) for batch in batched(samples, stride)
    )


def _fit_warm_starts(
    blocks: RDD, rows: int, kernel_maps: dict, problems: Sequence[_Problem]
) -> tuple[dict, dict]:
    """Return a warm start per problem and a ``_Guide`` per kernel map, or empty dicts if the table is small."""
    stride = rows // PILOT_ROWS
    if stride < MIN_PILOT_STRIDE:
        return {}, {}
    sample = blocks.mapPartitions(partial(_subsample_blocks, stride)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        bases = {
            key: _DecorrelatedBasis(kernel_map, sample, rows // stride)
            for key, kernel_map in kernel_maps.items()
        }
        # Each sampled row represents ``stride`` rows, but scaling C by that full weight would overfit the sample.
        pilot_problems = [
            problem._replace(c=problem.c * math.sqrt(stride)) for problem in problems
        ]
        solutions = _run_optimizers(sample, bases, pilot_problems, {})
        warm_starts = {
            problem: solutions[pilot][0]
            for problem, pilot in zip(problems, pilot_problems)
        }
        max_c_by_map = {
            problem.map_settings: problem
            for problem in sorted(problems, key=lambda problem: problem.c)
        }
        return warm_starts, {
            key: _Guide.of(warm_starts[problem], problem.epsilon, sample)
            for key, problem in max_c_by_map.items()
        }
    finally:
        sample.unpersist()


def _fit_problems(
    examples: Examples, problems: Sequence[_Problem]
) -> dict[_Problem, tuple[KernelModel, float]]:
    """Fit all problems together and return each one's model and held-out squared error."""
    blocks = _cached_blocks(examples)
    try:
        settings = dict.fromkeys(problem.map_settings for problem in problems)
        kernel_maps = {key: KernelMap.draw(*key, examples.width) for key in settings}
        warm_starts, guides = _fit_warm_starts(
            blocks, examples.rows, kernel_maps, problems
        )
        bases = {
            key: _DecorrelatedBasis(kernel_map, blocks, examples.rows, guides.get(key))
            for key, kernel_map in kernel_maps.items()
        }
        solutions = _run_optimizers(blocks, bases, problems, warm_starts)
    finally:
        blocks.unpersist()
    if unconverged := [
        problem for problem, (model, _) in solutions.items() if not model.converged
    ]:
        message = f"{len(unconverged)} of {len(solutions)} fit(s) did not converge, such as {unconverged[0]._asdict()}"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return solutions


def _build_problem(examples: Examples, params: Params, fold: int = NO_FOLD) -> _Problem:
    """Normalise the hyperparameters so that equivalent candidates compare equal."""
    if params["kernel"] not in KERNELS:
        raise ValueError(
            f"Unknown kernel {params['kernel']!r}; use one of {', '.join(KERNELS)}"
        )
    # Scaled features have unit variance unless constant, so the total variance is the number of non-constant features.
    gamma_presets = {
        "auto": 1 / examples.width,
        "scale": 1 / (np.count_nonzero(examples.scaler.deviations) or 1),
    }
    gamma = (
        1.0
        if params["kernel"] == "linear"
        else float(gamma_presets.get(params["gamma"], params["gamma"]))
    )
    return _Problem(
        params["kernel"],
        gamma,
        params["components"],
        float(params["c"]),
        float(params["epsilon"]),
        fold,
    )


class SupportVectorRegression(ModelFamily):
    """Epsilon-insensitive regression with an RBF, linear or cubic kernel.

    ``components`` is the dimension of the feature map: larger values approximate the kernel better but are slower.
    A fit that does not converge emits a ``ConvergenceWarning``, and its model is saved with ``converged=False``.
    """

    name = "svr"
    defaults = {
        "kernel": "rbf",
        "c": 100.0,
        "epsilon": 0.1,
        "gamma": "auto",
        "components": 2048,
    }
    grid = {
        "kernel": list(KERNELS),
        "c": [1.0, 3.0, 10.0, 30.0, 100.0],
        "epsilon": [0.01, 0.05, 0.1, 0.2, 0.5],
        "gamma": ["scale", "auto"],
    }
    schema = "kernel string, c double, epsilon double, gamma string, components int"

    def fit_many(
        self, examples: Examples, candidates: Sequence[Params]
    ) -> list[KernelModel]:
        """Fit one model per candidate on all examples, sharing the passes over the data."""
        problems = [
            _build_problem(examples, self.settings(params)) for params in candidates
        ]
        solutions = _fit_problems(examples, problems)
        return [solutions[problem][0] for problem in problems]

    def _fit(self, examples: Examples, params: Params) -> KernelModel:
        return self.fit_many(examples, [params])[0]

    def fold_errors(self, folds: Folds, candidates: Sequence[Params]) -> np.ndarray:
        problems = [
            [
                _build_problem(folds.examples, params, fold)
                for fold in range(folds.count)
            ]
            for params in candidates
        ]
        solutions = _fit_problems(
            folds.examples, [problem for row in problems for problem in row]
        )
        return np.array(
            [[solutions[problem][1] for problem in row] for row in problems]
        )

    def load(self, spark: SparkSession, folder: str) -> KernelModel:
        saved = read_json(spark, f"{folder}/kernel.json")
        deserialized = {
            "kernel_map": KernelMap.from_json(saved["kernel_map"]),
            "weights": np.array(saved["weights"]),
        }
        return KernelModel(**{**saved, **deserialized})
