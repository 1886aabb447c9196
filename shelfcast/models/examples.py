"""Scaled training examples, with holdout and k-fold splits."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_append, arrow_udf, col, lit

from shelfcast.models.roles import Roles
from shelfcast.operators import splitting
from shelfcast.operators.blocks import as_matrix
from shelfcast.operators.moments import (
    Moments,
    compute_moments_by_group,
    compute_moments,
)
from shelfcast.operators.scaling import Scaler
from shelfcast.sources.tables import ROW_ID

FEATURES = "features"
LABEL = "label"
PREDICTION = "prediction"
FOLD = "fold"
# Sentinel for the held-out fold when training on all rows.
NO_FOLD = -1
# Batch size for models that expand each row into many values.
BLOCK_ROWS = 1024

# Deterministic repartitioning uses small partitions up to this count, then switches to large ones.
PARTITION_COUNT_THRESHOLD = 256
LARGE_PARTITION_ROWS = 1_000_000


def _features_and_label() -> Column:
    return array_append(FEATURES, col(LABEL))


def repartition_deterministically(
    table: DataFrame, rows: int, partition_rows: float
) -> DataFrame:
    """Repartition the table and sort each partition by row ID only.

    This makes seeded sampling reproducible across runs, and a lost partition is recomputed identically.
    """
    num_small_partitions = min(
        math.ceil(rows / partition_rows), PARTITION_COUNT_THRESHOLD
    )
    num_partitions = max(
        2, num_small_partitions, math.ceil(rows / LARGE_PARTITION_ROWS)
    )
    return table.repartition(num_partitions, ROW_ID).sortWithinPartitions(ROW_ID)


@contextmanager
def pinned(table: DataFrame, rows: int, partition_rows: float) -> Iterator[DataFrame]:
    """Repartition the table deterministically and cache it for the duration of the ``with`` block."""
    cached_df = repartition_deterministically(table, rows, partition_rows).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def predict_by_block(
    table: DataFrame, predict_fn: Callable[[np.ndarray], np.ndarray], rows=BLOCK_ROWS
) -> DataFrame:
    """Add a ``prediction`` column by applying ``predict_fn`` to feature matrices of at most ``rows`` rows."""

    @arrow_udf("double")
    def predict_udf(features: pa.Array) -> pa.Array:
        blocks = (
            as_matrix(features[start : start + rows])
            for start in range(0, len(features), rows)
        )
        return pa.array(np.concatenate([np.empty(0), *map(predict_fn, blocks)]))

    return table.withColumn(PREDICTION, predict_udf(FEATURES))


@dataclass(frozen=True)
class Examples:
    """Rows with a row ID, a ``features`` array of z-scores and a ``label``. Other columns are passed through."""

    table: DataFrame
    rows: int
    scaler: Scaler
    known_moments: Moments | None = None

    @classmethod
    def prepare(cls, table: DataFrame, roles: Roles) -> "Examples":
        """Filter to usable rows and standardize their features. The same single pass computes their moments."""
        usable_df = roles.usable(table)
        raw_moments = compute_moments(usable_df, roles.values(), len(roles.columns))
        scaler = Scaler.from_moments(roles.features, raw_moments)
        label = col(roles.target).cast("double")
        scaled_df = usable_df.select(
            ROW_ID,
            *roles.identifiers,
            scaler.vector().alias(FEATURES),
            label.alias(LABEL),
        )
        return cls(scaled_df, raw_moments.rows, scaler, scaler.rescale(raw_moments))

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrame."""
        return self.table.sparkSession

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.scaler.features)

    @cached_property
    def moments(self) -> Moments:
        """The moments of the features, followed by the label."""
        return self.known_moments or compute_moments(
            self.table, _features_and_label(), self.width + 1
        )

    def with_rows(self, table: DataFrame, rows: int) -> "Examples":
        """Return a copy with different rows and the same scaler."""
        return replace(self, table=table, rows=rows, known_moments=None)

    def for_many_passes(self, min_partition_rows: int) -> DataFrame:
        """Select row ID, features, label and fold, in just enough partitions to use all cores and fit in memory."""
        fold_col = FOLD if FOLD in self.table.columns else lit(0).alias(FOLD)
        partition_rows = max(
            min_partition_rows, self.rows / self.spark.sparkContext.defaultParallelism
        )
        return repartition_deterministically(
            self.table.select(ROW_ID, FEATURES, LABEL, fold_col),
            self.rows,
            partition_rows,
        )

    def holdout(
        self,
        validation_fraction: float = splitting.VALIDATION_SHARE,
        seed: int = splitting.SEED,
        digest_rows: Sequence[tuple[str, int]] = (),
    ) -> tuple["Examples", "Examples"]:
        """Split into training and validation sets of exact sizes. Precomputed ``digest_rows`` skip the cutoff search."""
        is_validation = splitting.exact_holdout(
            self.table, validation_fraction, seed, digest_rows
        )
        validation_count = splitting.validation_row_count(
            self.rows, validation_fraction
        )
        return self.with_rows(
            self.table.filter(~is_validation), self.rows - validation_count
        ), self.with_rows(self.table.filter(is_validation), validation_count)

    def folds(
        self,
        num_folds: int,
        seed: int = splitting.SEED,
        bucket_rows: Sequence[int] = (),
    ) -> "Folds":
        """Assign the rows to ``num_folds`` shuffled folds. Precomputed ``bucket_rows`` save a pass over the data."""
        if self.rows < num_folds:
            raise ValueError(
                f"Cannot make {num_folds} folds of {self.rows} usable row(s)"
            )
        df = self.table.select(ROW_ID, FEATURES, LABEL)
        shuffled_df = splitting.with_shuffled_position(df, self.rows, seed, bucket_rows)
        folds_df = shuffled_df.select(
            ROW_ID, FEATURES, LABEL, splitting.fold_of_position(num_folds).alias(FOLD)
        )
        return Folds(self.with_rows(folds_df, self.rows), num_folds)


@dataclass(frozen=True)
class Folds:
    """Examples with a ``fold`` column that ranges from 0 to ``count`` - 1."""

    examples: Examples
    count: int

    @property
    def sizes(self) -> list[int]:
        """The row count of each fold."""
        return [
            len(range(fold, self.examples.rows, self.count))
            for fold in range(self.count)
        ]

    @cached_property
    def moments(self) -> list[Moments]:
        """The moments of each fold, computed in a single pass."""
        return compute_moments_by_group(
            self.examples.table,
            _features_and_label(),
            self.examples.width + 1,
            col(FOLD),
            self.count,
        )

    def moments_without(self, fold: int) -> Moments:
        """Return the combined moments of all folds except ``fold``."""
        return sum(
            self.moments[:fold] + self.moments[fold + 1 :],
            Moments.of_nothing(self.examples.width + 1),
        )

    def without(self, fold: int) -> Examples:
        """Return the examples of all folds except ``fold``."""
        train_df = self.examples.table.filter(col(FOLD) != fold)
        return self.examples.with_rows(train_df, self.examples.rows - self.sizes[fold])

    def only(self, fold: int) -> DataFrame:
        """Return the rows of one fold."""
        return self.examples.table.filter(col(FOLD) == fold)

    @contextmanager
    def pinned(self, partition_rows: int) -> Iterator["Folds"]:
        """Yield the same folds, cached for repeated passes."""
        with pinned(
            self.examples.table, self.examples.rows, partition_rows
        ) as cached_df:
            yield Folds(
                self.examples.with_rows(cached_df, self.examples.rows), self.count
            )
