"""Naive NumPy reference implementations used to verify the Spark models."""

import hashlib
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Sample:
    """The valid rows of a numeric table, with the statistics used to standardize its features."""

    frame: pd.DataFrame
    features: list[str]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, pdf: pd.DataFrame, features=None) -> "Sample":
        features = list(features or pdf.columns[1:-1])
        valid_pdf = pdf[
            np.isfinite(pdf[[*features, pdf.columns[-1]]]).all(axis=1)
        ].reset_index(drop=True)
        x = valid_pdf[features].to_numpy()
        return cls(
            valid_pdf,
            features,
            x.mean(axis=0),
            np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1),
        )

    def scaled(self, pdf: pd.DataFrame) -> np.ndarray:
        return (pdf[self.features].to_numpy() - self.mean) / self.scale

    @property
    def x(self) -> np.ndarray:
        return self.scaled(self.frame)

    @property
    def y(self) -> np.ndarray:
        return self.frame.iloc[:, -1].to_numpy()

    def shuffled(self, salt: str, indices=None) -> np.ndarray:
        digests = [
            hashlib.md5(f"{salt}:42:{row_id}".encode()).hexdigest()
            for row_id in self.frame.row_id
        ]
        return np.array(
            sorted(
                range(len(digests)) if indices is None else indices,
                key=digests.__getitem__,
            )
        )

    def holdout(self) -> tuple[np.ndarray, np.ndarray]:
        order = self.shuffled("holdout")
        holdout_size = -(-35 * len(order) // 100)
        return order[holdout_size:], order[:holdout_size]

    def folds(
        self, num_folds: int, indices=None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        order = self.shuffled("fold", indices)
        return [
            (np.setdiff1d(order, order[fold::num_folds]), order[fold::num_folds])
            for fold in range(num_folds)
        ]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def ridge(x, y, alpha=0.0, fit_intercept=True):
    """Return ridge weights and intercept, solving least squares on a design matrix augmented with the L2 penalty."""
    x_mean, y_mean = (
        (x.mean(axis=0), y.mean()) if fit_intercept else (np.zeros(x.shape[1]), 0.0)
    )
    design = np.vstack([x - x_mean, math.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        design, np.append(y - y_mean, np.zeros(x.shape[1])), rcond=1e-9
    )[0]
    return weights, y_mean - x_mean @ weights


def least_squares(x, y, fit_intercept=True, nonnegative=False):
    """Return least-squares weights and intercept, using projected coordinate descent if ``nonnegative``."""
    if not nonnegative:
        return ridge(x, y, 0.0, fit_intercept)
    x_mean, y_mean = (
        (x.mean(axis=0), y.mean()) if fit_intercept else (np.zeros(x.shape[1]), 0.0)
    )
    gram = (x - x_mean).T @ (x - x_mean)
    xty = (x - x_mean).T @ (y - y_mean)
    weights = np.zeros(x.shape[1])
    for _, j in itertools.product(range(300), np.flatnonzero(np.diag(gram) > 1e-9)):
        weights[j] = max(0, weights[j] + (xty[j] - gram[j] @ weights) / gram[j, j])
    return weights, y_mean - x_mean @ weights


def bayesian_ridge(
    x, y, alpha_1=1e-6, alpha_2=1e-6, lambda_1=1e-6, lambda_2=1e-6, max_iter=300
):
    """Fit Bayesian ridge regression and return the weights, intercept, noise precision and weight precision."""
    eigenvalues = np.linalg.svd(x - x.mean(axis=0), compute_uv=False) ** 2
    noise_precision = 1 / (y.var() or 1)
    weight_precision = 1.0
    previous_weights = None
    for _ in range(max_iter):
        weights, intercept = ridge(x, y, weight_precision / noise_precision)
        effective_dof = np.sum(
            noise_precision
            * eigenvalues
            / (weight_precision + noise_precision * eigenvalues)
        )
        weight_precision = (effective_dof + 2 * lambda_1) / (
            weights @ weights + 2 * lambda_2
        )
        noise_precision = (len(y) - effective_dof + 2 * alpha_1) / (
            np.square(x @ weights + intercept - y).sum() + 2 * alpha_2
        )
        if (
            previous_weights is not None
            and np.abs(weights - previous_weights).sum() < 1e-3
        ):
            break
        previous_weights = weights
    return (
        *ridge(x, y, weight_precision / noise_precision),
        noise_precision,
        weight_precision,
    )


def kernel_matrix(kernel: str, a, b):
    inner = a @ b.T
    if kernel == "rbf":
        return np.exp(
            (2 * inner - np.square(a).sum(axis=1)[:, None] - np.square(b).sum(axis=1))
            / a.shape[1]
        )
    return (inner / a.shape[1]) ** 3 if kernel == "poly" else inner


def fit_exact_svr(gram, y, c, epsilon, tolerance=0.5):
    """Fit SVR by sequential minimal optimisation and return the dual coefficients, intercept and dual objective.

    The dual objective is a lower bound on the primal objective, even if the solver stops early.
    """
    dual = np.zeros(len(y))
    residual = y.astype(float)
    diagonal = np.diag(gram)
    while True:
        grad_up = np.where(
            dual < c, residual - np.where(dual < 0, -epsilon, epsilon), -np.inf
        )
        grad_down = np.where(
            dual > -c, residual + np.where(dual > 0, -epsilon, epsilon), np.inf
        )
        i = grad_up.argmax()
        if grad_up[i] - grad_down.min() < tolerance:
            objective = dual @ (y + residual) / 2 - epsilon * np.abs(dual).sum()
            return dual, (grad_up[i] + grad_down.min()) / 2, objective
        curvature = np.maximum(diagonal[i] + diagonal - 2 * gram[i], 1e-12)
        j = (np.maximum(grad_up[i] - grad_down, 0) ** 2 / curvature).argmax()
        max_step = min(
            -dual[i] if dual[i] < 0 else c - dual[i],
            dual[j] if dual[j] > 0 else c + dual[j],
        )
        step = min((grad_up[i] - grad_down[j]) / curvature[j], max_step)
        dual[i], dual[j] = dual[i] + step, dual[j] - step
        residual -= step * (gram[i] - gram[j])


def _find_best_split(values, y, sample_weight, min_leaf):
    order = values.argsort()
    values = values[order]
    cum_weight = sample_weight[order].cumsum()
    cum_y = (sample_weight * y)[order].cumsum()
    splits = np.arange(min_leaf - 1, len(y) - min_leaf)
    splits = splits[values[splits] < values[splits + 1]]
    if not len(splits):
        return 0.0, 0.0
    gains = cum_y[splits] ** 2 / cum_weight[splits] + (
        cum_y[-1] - cum_y[splits]
    ) ** 2 / (cum_weight[-1] - cum_weight[splits])
    best = splits[gains.argmax()]
    return (
        gains.max() - cum_y[-1] ** 2 / cum_weight[-1],
        (values[best] + values[best + 1]) / 2,
    )


def fit_predict_tree(x, y, sample_weight, x_test, depth, min_leaf, tries, rng, gains):
    """Fit a regression tree recursively and predict ``x_test``, accumulating per-feature gains in ``gains``."""
    prediction = np.full(len(x_test), np.average(y, weights=sample_weight))
    if depth == 0 or len(y) < 2 * min_leaf:
        return prediction
    candidates = []
    for num_tried, feature in enumerate(rng.permutation(x.shape[1]), 1):
        if x[:, feature].min() < x[:, feature].max():
            candidates.append(
                (*_find_best_split(x[:, feature], y, sample_weight, min_leaf), feature)
            )
        if num_tried >= tries and candidates:
            break
    gain, threshold, feature = max(
        candidates, key=lambda split: split[0], default=(0, 0, 0)
    )
    if gain > 1e-6:
        gains[feature] += gain
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature], threshold)
            test_mask = compare(x_test[:, feature], threshold)
            subset = x[train_mask], y[train_mask], sample_weight[train_mask]
            prediction[test_mask] = fit_predict_tree(
                *subset, x_test[test_mask], depth - 1, min_leaf, tries, rng, gains
            )
    return prediction


def fit_predict_forest(x, y, x_test, trees, depth, min_leaf, tries):
    """Fit a random forest on bootstrap samples and return its ``x_test`` predictions and feature importances."""
    rng = np.random.default_rng(7)
    predictions = []
    importances = []
    for _ in range(trees):
        counts = np.bincount(rng.integers(len(y), size=len(y)), minlength=len(y))
        gains = np.zeros(x.shape[1])
        in_bag = counts > 0
        predictions.append(
            fit_predict_tree(
                x[in_bag],
                y[in_bag],
                counts[in_bag],
                x_test,
                depth,
                min_leaf,
                tries,
                rng,
                gains,
            )
        )
        importances.append(gains / gains.sum())
    return np.mean(predictions, axis=0), np.mean(importances, axis=0)


def fit_predict_boosting(x, y, x_test, iterations, depth, learning_rate):
    """Fit gradient-boosted trees and return their predictions for ``x_test``."""
    x_all = np.vstack([x, x_test])
    rng = np.random.default_rng(7)
    fitted = np.full(len(x_all), y.mean())
    for _ in range(iterations):
        residual = y - fitted[: len(y)]
        num_features = x.shape[1]
        fitted += learning_rate * fit_predict_tree(
            x,
            residual,
            np.ones(len(y)),
            x_all,
            depth,
            20,
            num_features,
            rng,
            np.zeros(num_features),
        )
    return fitted[len(y) :]


def _find_best_penalised_split(x, residual, indices, l2_penalty):
    def leaf_score(leaf_indices):
        return residual[leaf_indices].sum() ** 2 / (len(leaf_indices) + l2_penalty)

    masks = [column <= value for column in x[indices].T for value in np.unique(column)]
    splits = [
        (indices[mask], indices[~mask])
        for mask in masks
        if 20 <= mask.sum() <= len(indices) - 20
    ]
    scored = [
        (leaf_score(left) + leaf_score(right) - leaf_score(indices), (left, right))
        for left, right in splits
    ]
    return max(scored, key=lambda split: split[0], default=(0.0, ()))


def fit_predict_leafwise_boosting(
    x, y, iterations, max_leaves, max_depth, l2_penalty, learning_rate=0.1
):
    """Return the fitted values of gradient-boosted trees grown leaf-wise, splitting the highest-gain leaf first."""
    fitted = np.full(len(y), y.mean())
    for _ in range(iterations):
        residual, leaves = y - fitted, [(np.arange(len(y)), 0)]
        while len(leaves) < max_leaves:
            splits = [
                _find_best_penalised_split(x, residual, indices, l2_penalty)
                for indices, _ in leaves
            ]
            gains = [
                gain * (depth < max_depth)
                for (gain, _), (_, depth) in zip(splits, leaves)
            ]
            if max(gains) <= 0:
                break
            _, depth = leaves.pop(np.argmax(gains))
            leaves += [(indices, depth + 1) for indices in splits[np.argmax(gains)][1]]
        for indices, _ in leaves:
            fitted[indices] += (
                learning_rate * residual[indices].sum() / (len(indices) + l2_penalty)
            )
    return fitted


def chi_square(observed: np.ndarray) -> tuple[int, float]:
    """Return the degrees of freedom and chi-square statistic of a dense contingency table."""
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    deviations = np.maximum(np.abs(observed - expected) - (0.5 if dof == 1 else 0), 0)
    return dof, float((deviations**2 / expected).sum()) if dof else 0.0


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail probability, using the finite series for integer degrees of freedom."""
    if not dof or statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    offset = dof % 2 / 2
    # Terms further than this from the largest term are negligible at double precision.
    radius = 40 * math.isqrt(dof) + 1000
    peak = min(int(half_statistic), dof // 2)
    powers = (
        offset + index
        for index in range(max(peak - radius, 0), min(peak + radius, dof // 2))
    )
    terms = [
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    ]
    return math.fsum(terms) + (math.erfc(math.sqrt(half_statistic)) if dof % 2 else 0)
