"""Tests that the external shuffle preserves all rows, balances shards, and is uniform and deterministic."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from shelfcast.llm import queries
from shelfcast.llm.sharding import (
    fisher_yates_shuffle,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import documents, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows, settings


def assert_balanced_and_contiguous(pdf, num_shards):
    sizes = [len(range(shard, len(pdf), num_shards)) for shard in range(num_shards)]
    assert sorted(zip(pdf.shard, pdf.slot)) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


def test_write_shards_preserves_all_rows_in_slot_order(spark, tmp_path):
    texts = [None, None, "", "é" * 2_000_000, "twice", "twice", *map(str, range(997))]
    df = with_clashing_columns(
        documents(spark, texts, [None, None, 1, 2, 3, 3, *range(997)])
    )
    written_df = write_shards(df, f"{tmp_path}/shards", 8)
    assert_same_rows(written_df.drop("shard", "slot"), df.drop("shard", "slot"))
    assert_balanced_and_contiguous(written_df.select("shard", "slot").toPandas(), 8)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = pd.concat(
            pd.read_parquet(path).slot for path in sorted(shard_dir.glob("*.parquet"))
        )
        assert slots.tolist() == list(range(len(slots)))


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    df = spark.range(4000)
    baseline = shuffle_into_shards(df, 1, seed=1).toPandas().sort_values("slot")
    assert (
        abs(baseline.id.corr(baseline.slot)) < 0.06
        and 0.47 < (baseline.id.diff() > 0).mean() < 0.53
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        same_seed, other_seed = (
            collect_sorted_rows(shuffle_into_shards(df.repartition(7), 1, seed))
            for seed in (1, -2)
        )
    assert (
        collect_sorted_rows(list(baseline.itertuples(index=False)))
        == same_seed
        != other_seed
    )


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter()
    for _ in range(6000):
        fisher_yates_shuffle(items := [1, 2, 3], rng)
        permutation_counts[tuple(items)] += 1
    assert len(permutation_counts) == 6 and all(
        890 < count < 1110 for count in permutation_counts.values()
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    df = spark.range(6000).select(when(col("id") % 2 == 0, col("id")).alias("doc_id"))
    pdf = (
        shuffle_into_shards(df, 8, bucket_bytes=5000)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert_balanced_and_contiguous(pdf, 8)
    assert pdf.doc_id.isna().sum() == 3000 and pdf.task.value_counts().max() < 1000


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    pdf = queries.shard_manifest(spark, documents(spark, [None] * count)).toPandas()
    assert list(zip(pdf["size"], pdf.text_crc32)) == [(1, 0)] * count
    assert_balanced_and_contiguous(pdf, 8)


def test_query_manifest_matches_file_contents(spark, odd_dir):
    manifest_df = queries.shuffled_shards(spark, odd_dir)
    pdf = pd.read_parquet(f"{odd_dir}/documents.parquet")
    encoded = [(text or "").encode() for text in pdf.text]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in zip(pdf.doc_id, encoded)
    ]
    assert_same_rows(manifest_df.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_and_contiguous(manifest_df.toPandas(), 8)
