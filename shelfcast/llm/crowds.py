"""Skew handling: partition ordered sets into bounded tasks without comparing all pairs of near duplicates.

A bucket (``home``) is skewed if it exceeds one block. Its center (``centre``) is the set of tokens found in
a majority of a small sample of its sets. At Jaccard threshold t, a set that lacks m of the center's c tokens
and has x other tokens has slack (1 - t)c - 2(m + tx). Two sets share at least c - m - m' tokens out of at most
c + x + x', so they match if their slacks sum to zero or more. Sets proven to match this way form a clique
(``circle``), and only the remaining pairs are compared in the trie. The choice of center affects performance
but never the result.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.cells import unpack_column
from shelfcast.operators.lookups import Lookup
from shelfcast.sources.scratch import materialize

# Each set counts as at least this many shingles, which caps the number of sets per block.
MIN_SET_WEIGHT = 512
CENTER_SAMPLE_SIZE = 9
TILE_KEY_COLUMNS = ("home", "low_block", "high_block")


def find_skewed_buckets(sets_df: DataFrame, shingles_per_block: int) -> Lookup:
    """Return a lookup of the buckets that need more than one block, with the block count in ``blocks``."""
    buckets_df = _aggregate_loads(_explode_buckets(sets_df), "home").select(
        "home", _block_count("weight", "sets", shingles_per_block).alias("blocks")
    )
    return Lookup.store(buckets_df.filter("blocks > 1"), ["home"])


def find_cliques(
    ordered_df: DataFrame, skewed_buckets: Lookup, threshold: Fraction, all_linked: bool
) -> Lookup:
    """Return a lookup of clique membership, with each member's ``twin_digest`` as the ``digest`` key.

    ``circle`` is the smallest digest in the clique, and ``links`` is the document count of its other members.
    With ``all_linked``, every pair of members matches. Otherwise, each member only has to match the one
    nearest the center, which doubles the allowed radius. Slack is computed only in a set's lowest bucket.
    """
    sets_df = ordered_df.withColumn("home", array_min("prefix_homes"))
    with_center_df = (
        _compute_centers(sets_df, skewed_buckets)
        .attach(sets_df)
        .filter(col("centre").isNotNull())
    )
    by_digest = with_center_df.groupBy(
        col("twin_digest").alias("digest"),
        "home",
        _center_slack(threshold).alias("slack"),
    )
    slack_df = materialize(by_digest.agg(F.sum("copies").alias("copies")))
    if all_linked:
        members_df = slack_df.filter("slack >= 0")
    else:
        members_df = _with_bucket_totals(slack_df, F.max("slack").alias("most")).filter(
            "slack + most >= 0"
        )
    members_df = _with_bucket_totals(
        members_df, F.min("digest").alias("circle"), F.sum("copies").alias("documents")
    )
    return Lookup.store(
        members_df.selectExpr("digest", "circle", "documents - copies AS links"),
        ["digest"],
    )


def assign_single_tiles(sets_df: DataFrame) -> DataFrame:
    """Return one row per set and bucket, treating each bucket as a single tile."""
    single_block_cols = dict.fromkeys(["block", "low_block", "high_block"], lit(0))
    return _explode_buckets(sets_df).withColumns(
        {"circle": lit(None).cast("binary"), **single_block_cols}
    )


def assign_tiles(
    sets_df: DataFrame, cliques: Lookup, shingles_per_block: int
) -> DataFrame:
    """Replicate each set to every tile (pair of blocks) it must be compared in, for each of its buckets.

    The largest clique in a skewed bucket fills the last (inner) blocks, which are paired only with the
    remaining (outer) blocks.
    """
    bucketed_df = _explode_buckets(cliques.attach(sets_df).drop("links"))
    largest_clique = F.max(
        when(col("circle").isNotNull(), struct("weight", "sets", "circle"))
    ).alias("inner")
    bucket_loads = _aggregate_loads(bucketed_df, "home", "circle").groupBy("home")
    bucket_loads = bucket_loads.agg(
        largest_clique, F.sum("weight").alias("weight"), F.sum("sets").alias("sets")
    )
    outer_load = [
        col(name) - zeroifnull(col("inner")[name]) for name in ("weight", "sets")
    ]
    layouts_df = bucket_loads.filter(
        _block_count("weight", "sets", shingles_per_block) > 1
    ).select(
        "home",
        col("inner.circle").alias("inner_circle"),
        _block_count("inner.weight", "inner.sets", shingles_per_block).alias(
            "inner_blocks"
        ),
        _block_count(*outer_load, shingles_per_block).alias("outer_blocks"),
    )
    assigned_df = (
        Lookup.store(layouts_df, ["home"])
        .attach(bucketed_df)
        .fillna({"inner_blocks": 0, "outer_blocks": 1})
    )

    is_inner = col("circle") == col("inner_circle")
    digest_hash = xxhash64("digest")
    outer_blocks = col("outer_blocks")
    block = when(is_inner, outer_blocks + pmod(digest_hash, "inner_blocks")).otherwise(
        pmod(digest_hash, outer_blocks)
    )
    num_tiles = when(is_inner, outer_blocks).otherwise(
        outer_blocks + col("inner_blocks")
    )
    assigned_df = assigned_df.filter(num_tiles > 0).withColumn("block", block)
    assigned_df = assigned_df.withColumn(
        "other", explode(sequence(lit(0), num_tiles - 1))
    )
    tile_cols = [
        least("block", "other").alias("low_block"),
        greatest("block", "other").alias("high_block"),
    ]
    return assigned_df.select(*bucketed_df.columns, "block", *tile_cols)


def _explode_buckets(sets_df: DataFrame) -> DataFrame:
    return sets_df.withColumn("home", explode(array_distinct("prefix_homes")))


def _aggregate_loads(bucketed_df: DataFrame, *group_cols: str) -> DataFrame:
    weight = F.sum(greatest("size", lit(MIN_SET_WEIGHT)))
    return bucketed_df.groupBy(*group_cols).agg(
        weight.alias("weight"), count("*").alias("sets")
    )


def _block_count(
    weight: Column | str, num_sets: Column | str, shingles_per_block: int
) -> Column:
    return least(ceil(try_divide(weight, lit(shingles_per_block))), num_sets)


def _with_bucket_totals(sets_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    return Lookup.store(sets_df.groupBy("home").agg(*agg_exprs), ["home"]).attach(
        sets_df
    )


def _compute_centers(sets_df: DataFrame, skewed_buckets: Lookup) -> Lookup:
    def select_majority_tokens(sample: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            unpack_column(sample["tokens"], np.uint64), return_counts=True
        )
        return pa.table(
            {
                "home": sample["home"][:1],
                "centre": [tokens[2 * counts > sample.num_rows].tobytes()],
            }
        )

    # Spark applies the rank limit in each task before the shuffle, so even a huge bucket sends only a few rows per task.
    rank = row_number().over(Window.partitionBy("home").orderBy("digest"))
    ranked_df = (
        skewed_buckets.attach(sets_df)
        .filter("blocks > 1")
        .select("home", "tokens", rank.alias("place"))
    )
    by_bucket = ranked_df.filter(col("place") <= CENTER_SAMPLE_SIZE).groupBy("home")
    return Lookup.store(
        by_bucket.applyInArrow(select_majority_tokens, "home int, centre binary"),
        ["home"],
    )


def _center_slack(threshold: Fraction) -> Column:
    """Return each set's slack relative to its ``centre``, scaled by the threshold's denominator."""
    numerator, denominator = threshold.as_integer_ratio()

    def compute_slack(size: int, tokens: bytes, center: bytes) -> int:
        set_tokens = np.frombuffer(tokens, np.uint64)
        center_tokens = np.frombuffer(center, np.uint64)
        overlap = len(np.intersect1d(set_tokens, center_tokens))
        return (denominator - numerator) * len(center_tokens) - 2 * (
            denominator * (len(center_tokens) - overlap) + numerator * (size - overlap)
        )

    @arrow_udf("long")
    def slack_udf(sizes: pa.Array, tokens: pa.Array, centers: pa.Array) -> pa.Array:
        return pa.array(
            map(
                compute_slack,
                sizes.to_pylist(),
                tokens.to_pylist(),
                centers.to_pylist(),
            ),
            pa.int64(),
        )

    return slack_udf("size", "tokens", "centre")
