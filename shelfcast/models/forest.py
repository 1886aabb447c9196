"""Random forests. MLlib fits those whose hyperparameters bound their size; see ``deep_forest`` for the others."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.concurrency import map_jobs
from shelfcast.models.binned import BinnedRows, LabelScale, compute_bin_edges
from shelfcast.models.crowns import Sample
from shelfcast.models.deep_forest import (
    DeepForest,
    compute_gains_by_tree,
    held_out_errors,
)
from shelfcast.models.examples import LABEL, PREDICTION, Examples, Folds, pinned
from shelfcast.models.family import ModelFamily, Model, Params
from shelfcast.models.mllib_trees import MAX_NODES, MllibTrees, target_partition_rows
from shelfcast.models.subtrees import GrowthParams
from shelfcast.sources.files import exists


class _Settings(NamedTuple):
    trees: int
    growth: GrowthParams
    suits_mllib: bool

    @classmethod
    def of(cls, params: Params, num_features: int) -> "_Settings":
        subset_sizes = {"sqrt": math.isqrt(num_features), "all": num_features}
        features_per_split = subset_sizes.get(params["max_features"]) or int(
            float(params["max_features"]) * num_features
        )
        growth = GrowthParams(
            min(max(features_per_split, 1), num_features),
            params["min_samples_leaf"],
            params["max_depth"],
        )
        node_bound = (
            math.inf
            if growth.max_depth is None
            else params["n_estimators"] * 2 ** (growth.max_depth + 1)
        )
        return cls(
            params["n_estimators"],
            growth,
            params["use_mllib"] and node_bound <= MAX_NODES,
        )


def _mllib_fold_errors(
    folds: Folds, candidates: Sequence[_Settings]
) -> dict[tuple[_Settings, int], float]:
    def compute_error(job: tuple[_Settings, int]) -> float:
        settings, fold = job
        train = folds.without(fold)
        predictions_df = MllibTrees.fit(
            train.table, train.rows, settings.trees, settings.growth
        ).predict(folds.only(fold))
        return predictions_df.agg(F.sum((col(PREDICTION) - col(LABEL)) ** 2)).first()[0]

    jobs = [(settings, fold) for settings in candidates for fold in range(folds.count)]
    return dict(zip(jobs, map_jobs(folds.examples.spark, compute_error, jobs)))


def _deep_fold_errors(
    folds: Folds, candidates: Sequence[_Settings]
) -> dict[tuple[_Settings, int], float]:
    """Cross-validate deep forests. Candidates that differ only in tree count and depth share one forest per fold."""
    groups: dict[GrowthParams, list[_Settings]] = {}
    for settings in candidates:
        groups.setdefault(settings.growth._replace(max_depth=None), []).append(settings)
    scales = [LabelScale.of(folds.moments_without(fold)) for fold in range(folds.count)]

    def evaluate_fold(fold: int) -> dict:
        errors = {}
        with BinnedRows.of(
            folds.examples, compute_bin_edges(folds.without(fold))
        ) as binned:
            for group in groups.values():
                deepest_growth = max(
                    (candidate.growth for candidate in group),
                    key=lambda growth: growth.max_depth or math.inf,
                )
                forest_sizes = [
                    (candidate.trees, candidate.growth.max_depth) for candidate in group
                ]
                group_errors = held_out_errors(
                    binned, Sample(scales[fold], fold), deepest_growth, forest_sizes
                )
                errors |= {
                    (settings, fold): error
                    for settings, error in zip(group, group_errors)
                }
        return errors

    return reduce(
        or_, map_jobs(folds.examples.spark, evaluate_fold, range(folds.count))
    )


class RandomForest(ModelFamily):
    """Random forest regressor that averages squared-error trees trained on bootstrap samples.

    ``max_features`` is 'sqrt', 'all' or a fraction of the features; a ``max_depth`` of None is unlimited.
    With ``use_mllib``, MLlib fits any forest whose tree count and depth are small enough, regardless of
    table size. Most forests in the full grid are too large, so the grid disables MLlib for all candidates.
    """

    name = "rf"
    defaults = {
        "n_estimators": 200,
        "max_depth": 10,
        "min_samples_leaf": 4,
        "max_features": "0.5",
        "use_mllib": True,
    }
    grid = {
        "n_estimators": [200, 400, 800],
        "max_depth": [None, 10, 20, 30],
        "min_samples_leaf": [1, 2, 4],
        "max_features": ["sqrt", "0.3", "0.5", "all"],
        "use_mllib": [False],
    }
    schema = "n_estimators int, max_depth int, min_samples_leaf int, max_features string, use_mllib boolean"

    def _fit(self, examples: Examples, params: Params) -> Model:
        settings = _Settings.of(params, examples.width)
        if settings.suits_mllib:
            with pinned(
                examples.table, examples.rows, target_partition_rows(examples.rows)
            ) as cached_df:
                return MllibTrees.fit(
                    cached_df, examples.rows, settings.trees, settings.growth
                )
        with BinnedRows.of(examples) as binned:
            return DeepForest.fit(
                binned, LabelScale.of(examples.moments), settings.trees, settings.growth
            )

    def fold_errors(self, folds: Folds, candidates: Sequence[Params]) -> np.ndarray:
        all_settings = [
            _Settings.of(params, folds.examples.width) for params in candidates
        ]
        errors = {}
        with folds.pinned(target_partition_rows(folds.examples.rows)) as cached_folds:
            for use_mllib, score_fn in (
                (True, _mllib_fold_errors),
                (False, _deep_fold_errors),
            ):
                if backend_settings := [
                    settings
                    for settings in dict.fromkeys(all_settings)
                    if settings.suits_mllib == use_mllib
                ]:
                    errors |= score_fn(cached_folds, backend_settings)
        return np.array(
            [
                [errors[settings, fold] for fold in range(folds.count)]
                for settings in all_settings
            ]
        )

    def importances(
        self, examples: Examples, params: Params | None = None
    ) -> np.ndarray:
        """Return each feature's fraction of the squared-error reduction, averaged over trees; all 0 if no tree splits."""
        if not examples.rows:
            return np.zeros(examples.width)
        settings = _Settings.of(self.settings(params), examples.width)
        if settings.suits_mllib:
            return self.fit(examples, params).model.featureImportances.toArray()
        with BinnedRows.of(examples) as binned:
            gains = compute_gains_by_tree(
                binned, LabelScale.of(examples.moments), settings.trees, settings.growth
            )
        nonzero_gains = gains[gains.sum(axis=1) > 0]
        return (nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)).sum(
            axis=0
        ) / max(len(nonzero_gains), 1)

    def load(self, spark: SparkSession, folder: str) -> Model:
        return (
            DeepForest if exists(spark, f"{folder}/forest.json") else MllibTrees
        ).load(spark, folder)
