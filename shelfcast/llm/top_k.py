"""Exact top-k search by inner product, using a dual-tree search over cover trees.

Queries and data are hash-partitioned into blocks of bounded size. Each task indexes one block of each, searches
the two trees together and emits only its top k per query. A ranking window then merges the partial results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.cover_tree import NO_SCORE, POINTS_PER_BATCH, DualTreeSearch
from shelfcast.sources.scratch import materialize

# Inner products cannot overflow 64 bits if both squared norms are below this limit.
MAX_SQUARED_NORM = 2.0**63


def quantize(vector: Column | str, steps: int) -> Column:
    """Quantize each component x to the integer floor(steps * x).

    The result is null if the vector contains null, NaN or infinity, or its norm is so large that scores could overflow.
    """
    scaled = transform(vector, lambda component: component.cast("double") * steps)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    return when(squared_norm < MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, values_per_block: int = 2**21
) -> DataFrame:
    """Return the ``k`` highest-scoring rows of ``data`` per query, as query_id, rank (from 1), vec_id, score.

    Both tables need a ``vec_id`` and an integer ``vector``, as produced by ``quantize``. A query never
    matches its own id, ties are broken by the smaller id, and if there are fewer than ``k`` candidates
    all are returned. Each block holds about ``values_per_block`` vector components.

    Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated by keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded. If either table is empty, so is
    the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_queries, query_width = _materialize_vectors(queries)
    data, num_data_rows, data_width = _materialize_vectors(data)
    width = max(query_width, data_width, 1)
    num_query_blocks = max(1, math.ceil(num_queries * max(width, k) / values_per_block))
    parallelism = min(
        data.sparkSession.sparkContext.defaultParallelism,
        num_data_rows // POINTS_PER_BATCH,
    )
    num_data_blocks = max(
        1, math.ceil(num_data_rows * width / values_per_block), parallelism
    )

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    queries = queries.withColumn(
        "query_block", assign_block(num_query_blocks)
    ).withColumn("block", explode_blocks(num_data_blocks))
    data = data.withColumn("query_block", explode_blocks(num_query_blocks)).withColumn(
        "block", assign_block(num_data_blocks)
    )
    block_pairs = queries.groupBy("query_block", "block").cogroup(
        data.groupBy("query_block", "block")
    )
    candidates = block_pairs.applyInArrow(
        partial(_search_blocks, k, width), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _materialize_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the valid, deduplicated vectors and return them with their count and maximum dimension."""
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_vector = when(
        forall("vector", lambda component: component.isNotNull()), col("vector")
    )
    vectors = df.groupBy("vec_id").agg(F.max(valid_vector).alias("vector")).dropna()
    observation = Observation()
    materialized = materialize(
        vectors.observe(
            observation, count("*").alias("rows"), F.max(size("vector")).alias("width")
        )
    )
    return materialized, observation.get["rows"], observation.get["width"] or 0


def _ids_and_matrix(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.zeros((block.num_rows, width), np.int64)
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        block["vector"]
    ).to_numpy()
    return block["vec_id"].to_numpy(), matrix


def _search_blocks(k: int, width: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    if not queries.num_rows or not data.num_rows:
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )
    search = DualTreeSearch(
        *_ids_and_matrix(queries, width), *_ids_and_matrix(data, width), k
    ).run()
    has_score = search.scores != NO_SCORE
    query_ids = np.repeat(queries["vec_id"].to_numpy(), has_score.sum(axis=1))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": search.ids[has_score],
            "score": search.scores[has_score],
        }
    )
