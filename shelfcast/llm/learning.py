"""Shared training utilities for the small models: label validation, bounded sampling and an optimizer."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, xxhash64


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls, non-binary values and ids with conflicting labels."""
    valid_df = labels.filter(
        col("doc_id").isNotNull() & col("label").cast("double").isin(0, 1)
    )
    mean_labels_df = valid_df.groupBy("doc_id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    return mean_labels_df.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )


def sample_by_hash(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a deterministic sample of at most ``sample_size`` rows, independent of row order and partitioning.

    Every partition sends its top rows to a single task, so reduce large tables with ``presample_by_hash`` first.
    """
    return df.orderBy(_row_hash(df, seed)).limit(sample_size)


def presample_by_hash(
    df: DataFrame, total_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Filter to roughly the ``sample_size`` lowest-hash rows, plus a safety margin of ten standard deviations."""
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(total_rows, 1)
    return df.filter(_row_hash(df, seed) / 2.0**64 + 0.5 <= fraction)


def _row_hash(df: DataFrame, seed: int) -> Column:
    return xxhash64(lit(seed), *df.columns)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(
        self, parameters: list[np.ndarray], learning_rate: float, damping: float = 1e-8
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._damping = damping
        self._steps = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one gradient update to every parameter."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, exp_avg, exp_avg_sq, grad in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad * grad - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + self._damping)
