"""Sufficient statistics for linear models: means and centred cross-products.

Moments of disjoint sets of rows merge into the moments of their union, so one scan serves every
fold and every candidate of a hyperparameter search, and a stream can be summarised batch by batch.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfcast.operators.blocks import as_matrix, map_batches, tree_merge


def compute_matrix_moments(matrix: np.ndarray) -> tuple:
    """Return the row count, column means and scatter matrix. Shifting first makes constant columns exactly zero."""
    shifted = matrix - matrix[0]
    mean = shifted.mean(axis=0)
    shifted -= mean
    return len(matrix), matrix[0] + mean, shifted.T @ shifted


def combine(left: tuple, right: tuple) -> tuple:
    """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    (left_count, left_mean, left_scatter), (right_count, right_mean, right_scatter) = (
        left,
        right,
    )
    if not left_count or not right_count:
        return left if left_count else right
    count = left_count + right_count
    delta = right_mean - left_mean
    between_scatter = np.outer(delta, delta) * (left_count * right_count / count)
    return (
        count,
        left_mean + delta * (right_count / count),
        left_scatter + right_scatter + between_scatter,
    )


@dataclass(frozen=True)
class Moments:
    """The row count, column means and scatter matrix (centred cross-products) of a dataset."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_nothing(cls, num_columns: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))

    @classmethod
    def from_json(cls, data: dict) -> "Moments":
        """Deserialize the output of ``to_json``."""
        return cls(data["rows"], np.array(data["mean"]), np.array(data["scatter"]))

    def to_json(self) -> dict:
        """Return a JSON-serializable dict that preserves full precision."""
        return {
            "rows": self.rows,
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            *combine(
                (self.rows, self.mean, self.scatter),
                (other.rows, other.mean, other.scatter),
            )
        )


def compute_moments_by_group(
    df: DataFrame, values: Column, num_columns: int, group_id: Column, num_groups: int
) -> list[Moments]:
    """Compute the moments of an array column of ``num_columns`` doubles for groups 0 to ``num_groups`` - 1."""

    def merge(left: dict, right: dict) -> dict:
        return {
            **left,
            **{
                key: combine(left[key], moments) if key in left else moments
                for key, moments in right.items()
            },
        }

    def summarize_partition(batches):
        partition_moments = {}
        for batch in batches:
            matrix, keys = as_matrix(batch["values"]), batch["group"].to_numpy()
            partition_moments = merge(
                partition_moments,
                {
                    int(key): compute_matrix_moments(matrix[keys == key])
                    for key in np.unique(keys)
                },
            )
        yield partition_moments

    input_df = df.select(values.alias("values"), group_id.alias("group"))
    moments_by_group = (
        tree_merge(map_batches(input_df, summarize_partition), merge) or {}
    )
    return [
        (
            Moments(*moments_by_group[key])
            if key in moments_by_group
            else Moments.of_nothing(num_columns)
        )
        for key in range(num_groups)
    ]


def compute_moments(df: DataFrame, values: Column, num_columns: int) -> Moments:
    """Compute the moments of an array column of ``num_columns`` doubles."""
    return compute_moments_by_group(df, values, num_columns, lit(0), 1)[0]
