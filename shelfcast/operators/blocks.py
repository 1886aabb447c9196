"""Distributed aggregation over NumPy blocks, for models that MLlib does not provide.

Tasks reduce their blocks to partial results whose size depends on the model, never on the row count.
The library uses RDDs only for these blocks: an iterative fit makes hundreds of passes, and an RDD keeps
its blocks cached as arrays and avoids query planning on each pass.
"""

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.scratch import enable_checkpoints

# Maximum number of partial results that one process merges per key.
MERGE_FAN_IN = 64
# Partial results up to this total size are merged on the driver, without a shuffle.
MAX_COLLECTED_BYTES = 64 * 2**20
CHECKPOINT_EVERY = 10


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    arrays = arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def map_batches(
    table: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterator]
) -> RDD:
    """Apply ``convert`` to each partition's non-empty Arrow batches and return an RDD of the resulting objects."""

    def convert_and_pickle(batches):
        for item in convert(batch for batch in batches if batch.num_rows):
            yield pa.record_batch({"item": [pickle.dumps(item)]})

    return table.mapInArrow(convert_and_pickle, "item binary").rdd.map(
        lambda row: pickle.loads(row.item)
    )


def tree_merge(partials: RDD, merge: Callable):
    """Tree-aggregate partial results, with a depth based on the partition count. Return None for an empty RDD."""

    def null_safe_merge(left, right):
        return right if left is None else left if right is None else merge(left, right)

    depth = max(
        1, math.ceil(math.log(max(partials.getNumPartitions(), 1), MERGE_FAN_IN))
    )
    return partials.treeAggregate(None, null_safe_merge, null_safe_merge, depth)


def reduce_and_finalize_by_key(
    partials: RDD, keys: int, total_bytes: int, merge: Callable, finalize: Callable
) -> dict:
    """Reduce (key, partial result) pairs by key and return ``finalize(key, total)`` for each key.

    ``keys`` is the number of distinct keys and ``total_bytes`` an upper bound on the combined size of the
    partial results. They are merged on the driver if both that size and the partition count are small.
    """
    if (
        partials.getNumPartitions() <= MERGE_FAN_IN
        and total_bytes <= MAX_COLLECTED_BYTES
    ):
        return {
            key: finalize(key, total)
            for key, total in partials.reduceByKeyLocally(merge).items()
        }
    return reduce_and_finalize_on_executors(partials, keys, merge, finalize)


def reduce_and_finalize_on_executors(
    partials: RDD, keys: int, merge: Callable, finalize: Callable
) -> dict:
    """Reduce by key on the executors and collect only the output of ``finalize`` to the driver.

    Every partition may hold every key, so keys are salted with the partition index, and each
    merge stage divides the number of salts by ``MERGE_FAN_IN``.
    """
    num_salts = num_partitions = partials.getNumPartitions()

    def coarsen_salt(pair: tuple) -> tuple:
        (key, salt), partial = pair
        return (key, salt // MERGE_FAN_IN), partial

    salted = partials.mapPartitionsWithIndex(
        lambda salt, pairs: (((key, salt), partial) for key, partial in pairs)
    )
    while True:
        num_salts = math.ceil(num_salts / MERGE_FAN_IN)
        salted = salted.map(coarsen_salt).reduceByKey(
            merge, min(keys * num_salts, num_partitions)
        )
        if num_salts == 1:
            break
    try:
        return salted.map(
            lambda pair: (pair[0][0], finalize(pair[0][0], pair[1]))
        ).collectAsMap()
    finally:
        salted.cleanShuffleDependencies()


class CachedState:
    """Cached blocks updated between passes. Periodic checkpoints limit recomputation after executor loss."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        enable_checkpoints(spark)
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        self._updates = 0

    @property
    def current(self) -> RDD:
        """The blocks with all updates applied."""
        return self._cached[-1]

    def update(self, transform: Callable) -> None:
        """Lazily apply ``transform`` to every block. The previous RDD stays cached for the next pass to read."""
        if len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        self._cached.append(
            self.current.map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._updates += 1
        if self._updates % CHECKPOINT_EVERY == 0:
            self.current.checkpoint()

    def __enter__(self) -> "CachedState":
        return self

    def __exit__(self, *_) -> None:
        for blocks in self._cached:
            blocks.unpersist()
