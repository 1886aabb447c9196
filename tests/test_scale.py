"""Tests for operator scalability on large and skewed tables."""

import hashlib
import itertools
import math
import operator
import random
import re
import statistics

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from shelfcast.operators import blocks, splitting
from shelfcast.operators.group_values import single_column_levels, medians
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.ranking import with_running_totals, split_skewed_groups
from shelfcast.queries import filling, profiling
from shelfcast.sources.scratch import materialize, scratch_scope, get_shared_dir
from shelfcast.sources.tables import create_local_table
from tests.support import assert_same_rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_key_is_distributed_across_partitions(spark, as_if_large, hot_key):
    key = when(col("id") < 4000, lit(hot_key)).otherwise(col("id")).alias("key")
    lookup = Lookup.store(
        spark.range(6000).select(col("id").alias("key"), (-col("id")).alias("value")),
        ["key"],
    )
    joined_pdf = (
        lookup.attach(spark.range(8000).select("id", key))
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(joined_pdf.id) == list(range(8000))
        and joined_pdf.task.value_counts().max() < 2000
    )
    assert joined_pdf.value.equals((-joined_pdf.key).where(joined_pdf.key < 6000))


def test_join_is_correct_when_hot_keys_exceed_salting_limit(spark, as_if_large):
    lookup = Lookup.store(
        spark.range(90).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    joined_df = lookup.attach(
        spark.range(10_000).selectExpr("int(sqrt(id)) AS key", "id")
    )
    keys = [math.isqrt(row_id) for row_id in range(10_000)]
    assert_same_rows(
        joined_df,
        [(key, row_id, -key if key < 90 else None) for row_id, key in enumerate(keys)],
    )


def test_salting_supports_map_columns_and_dotted_column_names(spark, as_if_large):
    lookup = Lookup.store(
        create_local_table(spark, [(7, "seven")], "key int, value string"), ["key"]
    )
    joined_df = lookup.attach(
        spark.range(2000).selectExpr("7 AS key", "map(1, id) AS `a.b`")
    )
    result_pdf = joined_df.select(
        "value", spark_partition_id().alias("task")
    ).toPandas()
    assert (
        result_pdf.value.tolist() == ["seven"] * 2000
        and result_pdf.task.value_counts().max() < 1000
    )


@pytest.mark.parametrize("note", ["{}", "binary({})", "array({})", "array(struct({}))"])
def test_lookup_is_broadcast_based_on_measured_size(spark, capsys, note):
    def create_lookup(length: int) -> Lookup:
        return Lookup.store(
            spark.range(40).withColumn(
                "note", expr(note.format(f"repeat('x', {length})"))
            ),
            ["id"],
        )

    assert "BroadcastHashJoin" in get_query_plan(
        create_lookup(10).attach(spark.range(9)), capsys
    )
    assert not create_lookup(2**20).is_small


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    group_sizes = {None: 50, "huge": 2000, "one": 1, "small": 7}
    rows, expected = [], []
    for group, size in group_sizes.items():
        weights = [1 + position % 3 for position in range(size)]
        for position, (weight, preceding_total) in enumerate(
            zip(weights, itertools.accumulate(weights, initial=0))
        ):
            rows.append((group, position, weight))
            expected.append((group, position, weight, preceding_total, sum(weights)))
    df = create_local_table(spark, rows, "g string, place int, weight int")
    assert_same_rows(with_running_totals(df, ["g"], ["place"], col("weight")), expected)


def test_skewed_group_medians_are_exact_without_collecting_in_one_task(
    spark, as_if_large
):
    rng = random.Random(1)
    groups = {
        "spread": [
            rng.gauss(0, 1) * 10 ** rng.randrange(-200, 200) for _ in range(1000)
        ],
        "narrow": [1e9 + rng.random() for _ in range(1001)],
        "two values": [-1.0, 3.0] * 300,
        "endless tails": [-math.inf, 0.0, 0.0, math.inf] * 100,
        "cold": [1.0, 2.0, 4.0, 8.0],
    }
    rows = enumerate(
        (group, value) for group, values in groups.items() for value in values
    )
    df = create_local_table(
        spark, [(index, *row) for index, row in rows], "row_id long, g string, x double"
    )
    assert {row.g for row in split_skewed_groups(df, ["g"])[0].collect()} == {"cold"}
    expected = [
        ("g", group, statistics.median(values), len(values))
        for group, values in groups.items()
    ]
    assert_same_rows(medians(df, "x", single_column_levels("g")), expected, tolerance=0)


@pytest.mark.parametrize("count", [0, 1, 20, 9000])
def test_holdouts_and_folds_are_exact_at_any_size(spark, count):
    def get_shuffled_ids(purpose: str) -> list[int]:
        return sorted(
            range(-5, count - 5),
            key=lambda row_id: hashlib.md5(f"{purpose}:42:{row_id}".encode()).digest(),
        )

    df = spark.range(-5, count - 5).toDF("row_id")
    holdout_ids = get_shuffled_ids("holdout")[: -(-35 * count // 100)]
    assert_same_rows(
        df.where(splitting.exact_holdout(df)), [(row_id,) for row_id in holdout_ids]
    )
    assert_same_rows(
        splitting.with_shuffled_position(df, count),
        list(zip(get_shuffled_ids("fold"), range(count))),
    )


def test_partial_aggregates_are_merged_in_stages(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    partials_rdd = spark.sparkContext.parallelize(
        [(value % 3, value) for value in range(30)], 7
    )
    totals = blocks.reduce_and_finalize_by_key(
        partials_rdd, 3, 1000, operator.add, lambda key, total: total - key
    )
    assert totals == {key: sum(range(key, 30, 3)) - key for key in range(3)}


def test_cached_state_is_recomputed_from_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(blocks, "CHECKPOINT_EVERY", 2)
    with blocks.CachedState(spark, spark.sparkContext.parallelize([1, 2], 2)) as state:
        for _ in range(3):
            state.update(lambda value: 10 * value)
            state.current.count()
        assert b"ReliableCheckpointRDD" in state.current.toDebugString()
    assert state.current.collect() == [1000, 2000]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = materialize(spark.range(3)).inputFiles()[0]
        assert get_shared_dir(spark) in path
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)


def test_mixed_group_sample_is_limited_before_shuffle(spark, tiny_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        profiling.mixed_group_report(spark, tiny_dir), capsys
    )


def test_scans_prune_unused_columns(spark, tiny_dir, capsys):
    plan = get_query_plan(filling.key_lookup(spark, tiny_dir), capsys)
    assert (
        "ReadSchema: struct<row_id:bigint,item_identifier:string,item_weight:double>"
        in plan
    )
    assert "IsNotNull(item_identifier)" in plan
