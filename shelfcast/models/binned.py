"""Binned training data for the tree models: one byte per feature, with labels quantized to integers.

Integer sums are exact, so a fitted tree does not depend on how the rows are partitioned.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, posexplode

from shelfcast.models.examples import FEATURES, FOLD, LABEL, Examples
from shelfcast.operators.blocks import as_matrix
from shelfcast.operators.moments import Moments
from shelfcast.operators.ranking import ends_a_bin, with_running_totals
from shelfcast.sources.tables import ROW_ID

MAX_BINS = 255
# Approximate label quantization step, as a fraction of the label standard deviation.
LABEL_PRECISION = 2**-24
BATCHES_PER_BLOCK = 10
TASK_ROWS_CONFIG_KEY = "spark.shelfcast.treeTaskRows"
# If that config is unset, the per-task row limit is the number of packed rows that fit in this size.
DEFAULT_TASK_BYTES = 32 * 2**20
PARTITION_ROWS = 100_000


def max_rows_per_task(spark: SparkSession, num_features: int) -> int:
    """Return the per-task row limit for growing trees. It affects how work is distributed, never the model."""
    return int(
        spark.conf.get(
            TASK_ROWS_CONFIG_KEY,
            str(DEFAULT_TASK_BYTES // packed_row_dtype(num_features).itemsize),
        )
    )


def target_partition_rows(examples: Examples) -> int:
    """Return the target number of rows per partition for a pass over the examples."""
    return min(max_rows_per_task(examples.spark, examples.width), PARTITION_ROWS)


class LabelScale(NamedTuple):
    """Label quantization parameters: labels are encoded as multiples of ``unit`` offset from ``baseline``."""

    baseline: float
    unit: float

    @classmethod
    def of(cls, moments: Moments) -> "LabelScale":
        """Derive the scale from the label mean and standard deviation, rounded to absorb floating-point error."""
        mean = float(moments.mean[-1])
        std = math.sqrt(moments.scatter[-1, -1] / moments.rows)
        unit = max(math.ldexp(LABEL_PRECISION, math.frexp(std)[1]), math.ulp(mean))
        return cls(round(mean / unit) * unit if std else mean, unit)

    def whole(self, labels: np.ndarray) -> np.ndarray:
        """Quantize labels to integers, truncating toward the baseline so they stay within their original range."""
        return ((labels - self.baseline) / self.unit).astype(np.int64)


def compute_bin_edges(examples: Examples) -> list[np.ndarray]:
    """Compute each feature's upper bin edges from exact quantiles over all rows.

    Each value's weight is capped at one bin's worth of rows, leaving bins for rare values between frequent ones.
    """
    counts_df = (
        examples.table.select(posexplode(FEATURES).alias("feature", "x"))
        .groupBy("feature", "x")
        .count()
    )
    weight = least("count", lit(math.ceil(examples.rows / MAX_BINS)))
    ranked_df = with_running_totals(counts_df, ["feature"], ["x"], weight)
    upper_edges = (
        ranked_df.filter(ends_a_bin(MAX_BINS, col("before"), weight, col("total")))
        .select("feature", "x")
        .toArrow()
    )
    features, values = (column.to_numpy() for column in upper_edges.columns)
    return [
        np.append(np.sort(values[features == feature])[:-1], np.inf)
        for feature in range(examples.width)
    ]


def packed_row_dtype(num_features: int) -> np.dtype:
    """Return the structured dtype of a packed row."""
    return np.dtype(
        [
            (ROW_ID, "<i8"),
            (LABEL, "<f8"),
            (FOLD, "<i2"),
            ("bins", "u1", (num_features,)),
        ]
    )


def unpack_rows(blocks: pa.ChunkedArray, num_features: int) -> np.ndarray:
    """Deserialize a column of binary blocks into a structured array of rows."""
    return np.frombuffer(b"".join(blocks.to_pylist()), packed_row_dtype(num_features))


@dataclass(frozen=True)
class BinnedRows:
    """A binned dataset of ``rows`` rows, packed into ``blocks``, a DataFrame with one binary column, ``block``."""

    blocks: DataFrame
    edges: Sequence[np.ndarray]
    rows: int

    @staticmethod
    def pack(df: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
        """Bin and serialize rows into blocks. ``df`` needs row IDs and features; labels and folds are optional."""
        passthrough_cols = [
            name for name in (ROW_ID, LABEL, FOLD) if name in df.columns
        ]

        def pack_batch(batch: pa.RecordBatch) -> bytes:
            rows = np.zeros(batch.num_rows, packed_row_dtype(len(edges)))
            for name in passthrough_cols:
                rows[name] = batch[name].to_numpy(zero_copy_only=False)
            for feature, values in enumerate(as_matrix(batch[FEATURES]).T):
                rows["bins"][:, feature] = edges[feature].searchsorted(values)
            return rows.tobytes()

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed_batches in batched(
                (pack_batch(batch) for batch in batches if batch.num_rows),
                BATCHES_PER_BLOCK,
            ):
                yield pa.record_batch({"block": [b"".join(packed_batches)]})

        return df.select(*passthrough_cols, FEATURES).mapInArrow(
            pack_partition, "block binary"
        )

    @classmethod
    @contextmanager
    def of(
        cls, examples: Examples, edges: Sequence[np.ndarray] | None = None
    ) -> Iterator["BinnedRows"]:
        """Bin the examples, by default at their own quantiles, and persist the result until the context exits."""
        edges = edges or compute_bin_edges(examples)
        blocks_df = cls.pack(
            examples.for_many_passes(target_partition_rows(examples) // 4), edges
        ).persist()
        try:
            blocks_df.count()
            yield cls(blocks_df, edges, examples.rows)
        finally:
            blocks_df.unpersist()

    def arrays(self) -> RDD:
        """Return the blocks as an RDD of NumPy structured arrays."""
        row_dtype = packed_row_dtype(len(self.edges))
        return self.blocks.rdd.map(lambda row: np.frombuffer(row.block, row_dtype))
