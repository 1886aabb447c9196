"""Gradient-boosted regression trees with squared-error loss, a leaf limit and L2 regularization of leaf values.

MLlib's GBT supports neither setting. Here, tasks build residual histograms by leaf and feature bin, Spark
aggregates them by model, and splits are chosen from the totals, so no split relies on sampling. Each pass
over the data grows a tree by one level, for a bounded batch of models at a time.

If the data fits in one task, no aggregation is needed: each model is trained entirely within a task, and the
work is parallelized across models instead. Histograms hold integers, so both paths produce identical trees.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.hashing import mix64
from shelfcast.models import histogram_trees
from shelfcast.models.binned import (
    BinnedRows,
    LabelScale,
    target_partition_rows,
    max_rows_per_task,
)
from shelfcast.models.examples import (
    FOLD,
    LABEL,
    NO_FOLD,
    Examples,
    Folds,
    predict_by_block,
)
from shelfcast.models.family import ModelFamily, Params
from shelfcast.models.histogram_trees import TreeParams
from shelfcast.models.subtrees import NODE
from shelfcast.operators.blocks import CachedState, reduce_and_finalize_on_executors
from shelfcast.operators.splitting import SEED
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.tables import ROW_ID

# One row in ten is reserved as the validation set for early stopping.
MONITORED_ONE_IN = 10
# Validation error can plateau by chance, so early stopping waits until the cumulative learning rate reaches this.
# It takes that long for the model to capture 90% of even the simplest effect.
MIN_TOTAL_RATE = 2.5
# Models trained per batch. Each one caches one residual per row.
FITS_PER_WAVE = 10
TASKS_PER_CORE = 4
# Update the cached residuals once a model has this many finished trees not yet applied to them.
SETTLE_TREES = 3
# Prediction is vectorized over whole columns, which is only efficient for large blocks.
PREDICTION_ROWS = 2**14


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble: a baseline plus a sum of trees. Its size is bounded by the hyperparameters."""

    baseline: float
    nodes: np.ndarray

    def predict(self, table: DataFrame) -> DataFrame:
        """Add the ``prediction`` column without a shuffle."""
        return predict_by_block(table, self.values, PREDICTION_ROWS)

    def values(self, x: np.ndarray) -> np.ndarray:
        """Predict each row of a feature matrix. Memory use does not grow with the number of trees."""
        columns = np.ascontiguousarray(x.T)
        trees = histogram_trees.split_by_tree(self.nodes)
        return sum(
            (histogram_trees.predict_tree(tree, columns) for tree in trees),
            np.full(len(x), self.baseline),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as JSON."""
        nodes = {name: self.nodes[name].tolist() for name in NODE.names}
        write_json(
            spark, f"{folder}/trees.json", {"baseline": self.baseline, "nodes": nodes}
        )


def _concat_trees(trees: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, NODE), *trees])


class _Problem(NamedTuple):
    """The training configuration for one model, with ``fold`` held out."""

    shape: TreeParams
    max_trees: int
    patience: int | None
    trees_at_once: int
    scale: LabelScale
    fold: int

    @classmethod
    def of(cls, params: Params, scale: LabelScale, fold: int = NO_FOLD) -> "_Problem":
        learning_rate = params["learning_rate"]
        max_leaves = params["max_leaf_nodes"]
        if (
            learning_rate <= 0
            or min(params["max_iter"], params["trees_at_once"], max_leaves - 1) < 1
        ):
            raise ValueError(
                "Boosting needs a positive learning_rate, max_iter and trees_at_once, and two leaves"
            )
        max_depth = min(params["max_depth"] or max_leaves, max_leaves - 1)
        tree_params = TreeParams(
            learning_rate, max_depth, max_leaves, params["l2_regularization"]
        )
        return cls(
            tree_params,
            params["max_iter"],
            params["patience"],
            params["trees_at_once"],
            scale,
            fold,
        )


@dataclass(frozen=True)
class _Rows:
    """A block of binned rows, with bins indexed globally across all features."""

    bins: np.ndarray
    folds: np.ndarray
    set_aside: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray, bin_features: np.ndarray) -> "_Rows":
        bin_offsets = np.unique(bin_features, return_index=True)[1].astype(
            np.min_scalar_type(len(bin_features))
        )
        is_validation = (
            mix64(block[ROW_ID].astype(np.uint64) + SEED) % MONITORED_ONE_IN == 0
        )
        return cls(block["bins"] + bin_offsets, block[FOLD].copy(), is_validation)

    def __reduce__(self) -> tuple:
        """Pickle without the cached ``columns``, which are cheaper to recompute than to store."""
        return _Rows, (self.bins, self.folds, self.set_aside)

    @cached_property
    def columns(self) -> np.ndarray:
        return np.ascontiguousarray(self.bins.T)

    def parts(self, problem: _Problem) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks for the training, early-stopping validation and held-out rows."""
        is_held_out = self.folds == problem.fold
        is_validation = self.set_aside & ~is_held_out & (problem.patience is not None)
        return ~(is_held_out | is_validation), is_validation, is_held_out

    def steps(self, trees: np.ndarray) -> list[np.ndarray]:
        """Return each tree's contribution to each row's prediction."""
        return [
            histogram_trees.predict_tree(tree, self.columns)
            for tree in histogram_trees.split_by_tree(trees)
        ]


class _PassInput(NamedTuple):
    """One model's input to a pass: finished trees not yet applied to its residuals, and trees still growing."""

    problem: _Problem
    unsettled: np.ndarray
    growing: np.ndarray

    def tally(
        self, rows: _Rows, residuals: np.ndarray, num_bins: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Compute validation and held-out errors after each unapplied tree, and histograms for the growing trees."""
        train_mask, *eval_masks = rows.parts(self.problem)
        tree_predictions = rows.steps(self.unsettled)
        errors = np.empty((2, len(tree_predictions)))
        for tree_index, predictions in enumerate(tree_predictions):
            residuals = residuals - predictions
            errors[:, tree_index] = [
                np.square(residuals.compress(mask)).sum() for mask in eval_masks
            ]
        return errors, histogram_trees.tally(
            self.growing, rows.bins, rows.columns, residuals, train_mask, num_bins
        )

    def deepen(self, total: tuple, bin_features: np.ndarray) -> tuple:
        """Grow the trees one level from the aggregated histograms; return (errors, finished trees, growing trees)."""
        finished, growing = histogram_trees.deepen(
            self.growing, total[1], bin_features, self.problem.shape
        )
        # When trees grow one at a time, residuals stay fixed, so leaf values need no extra pass to be recomputed.
        if self.problem.trees_at_once == 1 and not growing["open"].any():
            finished = finished + histogram_trees.finalize_trees(growing)
            growing = growing[:0]
        return total[0], finished, growing


@dataclass
class _FitState:
    """The training state of one model. Entry ``i`` of each error list is the error after ``i + 1`` trees."""

    problem: _Problem
    growing: np.ndarray = field(default_factory=lambda: histogram_trees.new_tree(0))
    trees: list[np.ndarray] = field(default_factory=list)
    settled: int = 0
    monitored_errors: list[float] = field(default_factory=list)
    held_out_errors: list[float] = field(default_factory=list)

    @property
    def scored(self) -> int:
        return len(self.monitored_errors)

    @property
    def has_stalled(self) -> bool:
        patience = self.problem.patience
        if patience is None or self.scored <= max(
            patience, MIN_TOTAL_RATE / self.problem.shape.learning_rate
        ):
            return False
        return min(self.monitored_errors[-patience:]) >= min(
            self.monitored_errors[:-patience]
        )

    @property
    def is_done(self) -> bool:
        cannot_split = self.scored > 0 and len(self.trees[self.scored - 1]) == 1
        return cannot_split or self.has_stalled or self.scored == self.problem.max_trees

    def next_pass(self) -> _PassInput:
        return _PassInput(
            self.problem, _concat_trees(self.trees[self.settled :]), self.growing
        )

    def settle(self) -> np.ndarray:
        """Mark pending scored trees as applied and return them. The caller must subtract them from the residuals."""
        pending_trees, self.settled = (
            self.trees[self.settled : self.scored],
            self.scored,
        )
        return _concat_trees(pending_trees)

    def record(
        self, errors: np.ndarray, finished: list[np.ndarray], growing: np.ndarray
    ) -> None:
        """Record the result of a pass, and start a new tree if ``max_trees`` and ``trees_at_once`` allow it."""
        rescaled_errors = (errors * self.problem.scale.unit**2).tolist()
        self.monitored_errors[self.settled :], self.held_out_errors[self.settled :] = (
            rescaled_errors
        )
        self.trees += finished
        num_growing = np.count_nonzero(growing["root"])
        num_started = len(self.trees) + num_growing
        if (
            num_started < self.problem.max_trees
            and num_growing < self.problem.trees_at_once
        ):
            growing = np.concatenate([growing, histogram_trees.new_tree(num_started)])
        self.growing = growing

    def nodes(self, edges: Sequence[np.ndarray]) -> np.ndarray:
        """Return the scored trees, with thresholds and values converted back to the feature and label scales."""
        nodes = _concat_trees(self.trees[: self.scored])
        nodes["threshold"] = np.where(
            nodes["child"], np.concatenate(edges)[nodes["threshold"].astype(int)], 0
        )
        nodes["value"] *= self.problem.scale.unit
        return nodes


def _fit_locally(
    problem: _Problem, rows: _Rows, labels: np.ndarray, bin_features: np.ndarray
) -> _FitState:
    """Fit a model on a single in-memory block. Only concurrently grown trees need the pass-by-pass loop."""
    fit, residuals = _FitState(problem), problem.scale.whole(labels).astype(float)
    if problem.trees_at_once > 1:
        while not fit.is_done:
            pass_input = fit.next_pass()
            fit.record(
                *pass_input.deepen(
                    pass_input.tally(rows, residuals, len(bin_features)), bin_features
                )
            )
            residuals -= sum(rows.steps(fit.settle()))
        return fit
    train_mask, *_ = rows.parts(problem)
    trees = histogram_trees.grow_trees(
        rows.bins[train_mask], residuals[train_mask], bin_features, problem.shape
    )
    eval_rows, residuals = (
        _Rows(
            rows.bins[~train_mask], rows.folds[~train_mask], rows.set_aside[~train_mask]
        ),
        residuals[~train_mask],
    )
    _, *eval_masks = eval_rows.parts(problem)
    while not fit.is_done:
        tree = next(trees)
        residuals -= eval_rows.steps(tree)[0]
        fit.record(
            np.array(
                [[np.square(residuals.compress(mask)).sum()] for mask in eval_masks]
            ),
            [tree],
            fit.growing,
        )
        fit.settled = fit.scored
    return fit


def _fit_in_tasks(
    blocks: RDD,
    problems: Sequence[_Problem],
    bin_features: np.ndarray,
    extract_result: Callable,
) -> list:
    """Replicate the data to several tasks, each of which fits a subset of the models."""
    num_tasks = min(len(problems), TASKS_PER_CORE * blocks.context.defaultParallelism)

    def fit_assigned_models(item: tuple) -> Iterator[tuple]:
        task_id = item[0]
        block = np.concatenate(list(item[1]))
        rows = _Rows.of(block, bin_features)
        for model_id in range(task_id, len(problems), num_tasks):
            yield model_id, extract_result(
                _fit_locally(problems[model_id], rows, block[LABEL], bin_features)
            )

    replicated_rdd = blocks.flatMap(
        lambda block: ((task_id, block) for task_id in range(num_tasks))
    ).groupByKey(num_tasks)
    results = replicated_rdd.flatMap(fit_assigned_models).collectAsMap()
    return [results[model_id] for model_id in range(len(problems))]


def _fit_distributed(
    blocks: RDD,
    problems: Sequence[_Problem],
    bin_features: np.ndarray,
    spark: SparkSession,
) -> list[_FitState]:
    """Fit a batch of models concurrently without shuffling the training rows."""

    def init_residuals(block: np.ndarray) -> tuple:
        return _Rows.of(block, bin_features), dict(
            enumerate(problem.scale.whole(block[LABEL]) for problem in problems)
        )

    def make_residual_updater(trees: Mapping[int, np.ndarray]) -> Callable:
        return lambda item: (
            item[0],
            {
                model_id: item[1][model_id] - sum(item[0].steps(trees[model_id]))
                for model_id in trees
            },
        )

    fits = [_FitState(problem) for problem in problems]
    with CachedState(spark, blocks.map(init_residuals)) as state:
        while active_fits := {
            model_id: fit for model_id, fit in enumerate(fits) if not fit.is_done
        }:
            if any(
                fit.scored - fit.settled >= SETTLE_TREES for fit in active_fits.values()
            ):
                state.update(
                    make_residual_updater(
                        {
                            model_id: fit.settle()
                            for model_id, fit in active_fits.items()
                        }
                    )
                )
            passes = {
                model_id: fit.next_pass() for model_id, fit in active_fits.items()
            }
            for model_id, result in _sum_and_deepen(
                state.current, passes, bin_features
            ).items():
                active_fits[model_id].record(*result)
    return fits


def _sum_and_deepen(
    state: RDD, passes: Mapping[int, _PassInput], bin_features: np.ndarray
) -> dict[int, tuple]:
    def compute_stats(item: tuple) -> Iterator[tuple]:
        rows, residuals = item
        return (
            (model_id, pass_input.tally(rows, residuals[model_id], len(bin_features)))
            for model_id, pass_input in passes.items()
        )

    def merge_stats(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], [a + b for a, b in zip(left[1], right[1])]

    def grow_level(model_id: int, total: tuple) -> tuple:
        return passes[model_id].deepen(total, bin_features)

    # Reduce on the executors: a fit takes thousands of passes, so even small histograms would overload the driver.
    return reduce_and_finalize_on_executors(
        state.flatMap(compute_stats), len(passes), merge_stats, grow_level
    )


def _fit_problems(
    binned: BinnedRows,
    problems: Sequence[_Problem],
    extract_result: Callable[[_FitState], object],
) -> list:
    """Fit one model per problem and return ``extract_result`` applied to each fit."""
    spark = binned.blocks.sparkSession
    bin_features = np.repeat(
        np.arange(len(binned.edges)),
        [len(feature_edges) for feature_edges in binned.edges],
    )
    if binned.rows <= max_rows_per_task(spark, len(binned.edges)):
        return _fit_in_tasks(binned.arrays(), problems, bin_features, extract_result)
    batches = batched(problems, FITS_PER_WAVE)
    return [
        extract_result(fit)
        for batch in batches
        for fit in _fit_distributed(binned.arrays(), batch, bin_features, spark)
    ]


class GradientBoosting(ModelFamily):
    """An additive ensemble of small trees, each fitted to the residuals of the previous ones.

    Training stops early once ``patience`` consecutive trees fail to reduce the error on a 10% validation
    split; ``patience=None`` fits ``max_iter`` trees on all rows. With ``trees_at_once`` above 1, a tree starts
    before the previous ones are finished. This saves passes over a large table but changes the model
    slightly; keep it at most 1 / ``learning_rate``.
    """

    name = "hgb"
    defaults = {
        "learning_rate": 0.1,
        "max_iter": 300,
        "max_depth": 8,
        "l2_regularization": 0.0,
        "max_leaf_nodes": 31,
        "patience": 10,
        "trees_at_once": 1,
    }
    grid = {
        "learning_rate": [0.03, 0.06, 0.1],
        "max_iter": [300, 600, 900],
        "max_depth": [None, 8, 12],
        "l2_regularization": [0.0, 0.001, 0.01],
        "max_leaf_nodes": [31, 63, 127],
    }
    schema = (
        "learning_rate double, max_iter int, max_depth int, l2_regularization double, max_leaf_nodes int, "
        "patience int, trees_at_once int"
    )

    def _fit(self, examples: Examples, params: Params) -> BoostedTrees:
        problem = _Problem.of(params, LabelScale.of(examples.moments))
        with BinnedRows.of(examples) as binned:
            edges = binned.edges
            (nodes,) = _fit_problems(binned, [problem], lambda fit: fit.nodes(edges))
        return BoostedTrees(problem.scale.baseline, nodes)

    def fold_errors(self, folds: Folds, candidates: Sequence[Params]) -> np.ndarray:
        """Compute the held-out error for each candidate and fold.

        A smaller ensemble is a prefix of a larger one, so candidates that differ only in ``max_iter`` share fits.
        As with feature scaling, bin edges are computed from all folds.
        """
        max_iter_override = {
            "max_iter": max(params["max_iter"] for params in candidates)
        }
        with folds.pinned(
            target_partition_rows(folds.examples)
        ) as cached_folds, BinnedRows.of(cached_folds.examples) as binned:
            scales = [
                LabelScale.of(cached_folds.moments_without(fold))
                for fold in range(folds.count)
            ]
            problems = [
                [
                    _Problem.of({**params, **max_iter_override}, scale, fold)
                    for fold, scale in enumerate(scales)
                ]
                for params in candidates
            ]
            unique_problems = list(
                dict.fromkeys(problem for row in problems for problem in row)
            )
            errors = dict(
                zip(
                    unique_problems,
                    _fit_problems(
                        binned, unique_problems, lambda fit: fit.held_out_errors
                    ),
                )
            )
        max_iters = [params["max_iter"] for params in candidates]
        return np.array(
            [
                [errors[problem][:max_iter][-1] for problem in row]
                for row, max_iter in zip(problems, max_iters)
            ]
        )

    def load(self, spark: SparkSession, folder: str) -> BoostedTrees:
        saved = read_json(spark, f"{folder}/trees.json")
        return BoostedTrees(
            saved["baseline"],
            np.array(list(zip(*map(saved["nodes"].get, NODE.names))), NODE),
        )
