"""Shuffle a table into shards with a two-pass external shuffle.

The first pass assigns records to buckets by a seeded hash. The second loads one bucket at a time,
applies a Fisher-Yates shuffle and writes it. The concatenated buckets form a random permutation,
which is split into shards of equal row count. The records cross the network only once.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shelfcast.llm.tables import (
    broadcast_if_small,
    get_shuffle_partitions,
    unpack_document,
)
from shelfcast.llm.words import ROW_BYTES
from shelfcast.sources.scratch import materialize

# Enough parallelism for a small cluster. Fixed so that the output order does not depend on the cluster.
MIN_BUCKETS = 256


def shuffle_into_shards(
    table: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 32 * 2**20
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both numbered consecutively from 0.

    Shard row counts differ by at most one. The same rows and settings give the same order regardless of
    input partitioning, unless the duplicates of a single row exceed the bucket size: those are salted
    by their position in the input. All rows are kept, including duplicate, oversized and all-null rows,
    and an empty table stays empty. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    content = col("document").cast("string")
    records = table.select(struct("*").alias("document")).withColumns(
        {
            "draw": xxhash64(lit(seed), content),
            "bytes": octet_length(content).cast("long") + ROW_BYTES,
        }
    )
    key_stats = materialize(
        records.groupBy("draw").agg(
            count("*").alias("rows"), F.sum("bytes").alias("bytes")
        )
    )
    is_skewed = (col("rows") > 1) & (col("bytes") > bucket_bytes)
    num_rows, total_bytes, num_skewed = key_stats.agg(
        F.sum("rows"), F.sum("bytes"), count_if(is_skewed)
    ).first()
    if num_skewed:
        skewed_keys = broadcast_if_small(key_stats.filter(is_skewed).select("draw"))
        salted_key = xxhash64("draw", monotonically_increasing_id())
        salted = materialize(
            records.join(skewed_keys, "draw", "left_semi").withColumn(
                "draw", salted_key
            )
        )
        records = records.join(skewed_keys, "draw", "left_anti").unionByName(salted)
        key_stats = key_stats.filter(~is_skewed).union(
            salted.select("draw", lit(1), "bytes")
        )

    num_buckets = max(MIN_BUCKETS, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = pmod("draw", lit(num_buckets)).alias("bucket")
    offset = F.sum("rows").over(Window.orderBy("bucket")) - col("rows")
    headers = (
        key_stats.groupBy(bucket)
        .agg(F.sum("rows").alias("rows"))
        .select("bucket", offset.alias("before"))
    )
    # Pass each bucket's offset as an extra header row to avoid a join against the records.
    bucketed = records.select("document", "draw", bucket).unionByName(
        headers, allowMissingColumns=True
    )

    num_tasks = min(num_buckets, get_shuffle_partitions(table.sparkSession))
    bucketed = bucketed.withColumn(
        "task", expr(f"int(bucket * {num_tasks} DIV {num_buckets})")
    )
    schema = (
        bucketed.select("document").schema.add("shard", "integer").add("slot", "long")
    )
    by_bucket = bucketed.repartitionById(num_tasks, "task").groupBy("task", "bucket")
    return unpack_document(
        by_bucket.applyInArrow(
            lambda group: _shuffle_bucket(group, seed, num_rows, shards), schema
        )
    )


def write_shards(
    table: DataFrame, path: str, shards: int, **shuffle_options
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` as Parquet to the new directory ``path`` and read it back.

    Each shard is a partition directory ``shard=<number>``. Reading its files in name order yields rows in slot order.
    """
    shuffled = shuffle_into_shards(table, shards, **shuffle_options)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return table.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates_shuffle(items: list, rng: np.random.Generator) -> None:
    """Shuffle in place by iterating backwards and swapping each item with a random one at or before it."""
    swap_indices = rng.integers(np.arange(1, len(items) + 1)).tolist()
    for i in reversed(range(len(items))):
        items[i], items[swap_indices[i]] = items[swap_indices[i]], items[i]


def _shuffle_bucket(
    bucket: pa.Table, seed: int, num_rows: int, shards: int
) -> pa.Table:
    # Sort by the hash key first so that task retries are deterministic. The header row sorts last.
    *order, header_idx = pc.sort_indices(bucket["draw"]).to_pylist()
    fisher_yates_shuffle(
        order,
        np.random.default_rng([seed % 2**64, bucket["bucket"][header_idx].as_py()]),
    )
    positions = bucket["before"][header_idx].as_py() + np.arange(len(order))
    shard_starts = np.arange(shards) * (num_rows // shards) + np.minimum(
        np.arange(shards), num_rows % shards
    )
    shard = np.searchsorted(shard_starts, positions, side="right").astype(np.int32) - 1
    return pa.table(
        {
            "document": bucket["document"].take(order),
            "shard": shard,
            "slot": positions - shard_starts[shard],
        }
    )
