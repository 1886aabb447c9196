"""Test source mixing against iterative reference implementations of target redistribution and block apportionment."""

import random
import re
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest

from shelfcast.llm import queries
from shelfcast.llm.mixing import (
    apportion_blocks,
    mix_sources,
    weights_by_name,
    round_robin_weights,
)
from shelfcast.sources.tables import create_local_table
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_same_rows, settings

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes, weights, scale=1.5):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    targets = {}
    while remaining_weights:
        words_per_weight = (scale * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped = [
            source
            for source, weight in remaining_weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        for source in capped or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * words_per_weight, 2 * sizes[source]
            )
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["a", "B", "é", "😀", "￿", "", None] * 30
    generated = [
        (doc_id, generate_text(rng, rng.randrange(80)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *generated,
        generated[0],
        (None, "no\xa0id\x0bhere", "a"),
        (-1, None, "a"),
        (-2, " ", "mute"),
        (-3, "w " * 9000, "B"),
    ]


def test_quotas_match_sequential_sainte_lague_apportionment(spark):
    targets = {
        "a": 5300.0,
        "b": 2400.0,
        "c": 2400.0,
        "d": 120.0,
        "e": 35.0,
        "f": 0.0,
        None: 800.0,
    }
    total_blocks = round(sum(targets.values()) / 50)
    allocated = Counter()
    expected = Counter()
    for shard in range(7):
        while allocated.total() < total_blocks * (shard + 1) // 7:
            next_source = max(
                targets,
                key=lambda source: Fraction(targets[source])
                / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            expected[next_source, shard] += 1
    quotas_df = apportion_blocks(
        create_local_table(spark, targets.items(), "source string, target double"),
        7,
        50,
    )
    expected_rows = [
        (source, shard, expected[source, shard])
        for source in targets
        for shard in range(7)
    ]
    assert_same_rows(quotas_df.select("source", "shard", "blocks"), expected_rows)


@pytest.mark.parametrize("scale", [0.3, 1.5, 5.0])
def test_source_totals_approximate_redistributed_targets(spark, rows, scale):
    mix = mix_sources(
        create_local_table(spark, rows, SCHEMA),
        round_robin_weights([5, 2, 1]),
        scale,
        block_words=16,
    )
    amounts = mix.amounts().collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in amounts:
        assert (
            row.size == len((row.text or "").encode().split())
            and 0 <= row.taken <= 2 * row.size
        )
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes, [5, 2, 1], scale)
    assert len(amounts) == len(rows) and sampled_words == pytest.approx(
        targets, abs=2 * 16
    )
    for row in amounts:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )


def test_blocks_have_equal_size_and_match_quotas(spark, rows):
    weights = weights_by_name({"hot": 9, None: 1})
    mix = mix_sources(
        create_local_table(spark, rows, SCHEMA), weights, 0.7, shards=3, block_words=50
    )
    pieces_pdf = mix.pieces().toPandas().fillna({"source": "none"})
    block_sizes = pieces_pdf.groupby(["source", "shard", "block"]).words.sum()
    assert set(block_sizes) == {50} and pieces_pdf.words.sum() == sum(
        row.taken for row in mix.amounts().collect()
    )
    quotas = {
        (row.source or "none", row.shard): row.blocks
        for row in mix.quotas.where("blocks > 0").collect()
    }
    assert (
        block_sizes.groupby(["source", "shard"]).size().to_dict() == quotas
        and len(quotas) == 6
    )


def test_mix_depends_only_on_seed_and_input_rows(spark, rows):
    def collect_amounts(df, seed):
        amounts_df = mix_sources(df, round_robin_weights([1]), 0.5, seed=seed).amounts()
        return Counter(map(tuple, amounts_df.select("doc_id", "taken").collect()))

    df = create_local_table(spark, rows, SCHEMA)
    baseline = collect_amounts(df, 1)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            collect_amounts(with_clashing_columns(df).repartition(5), 1)
            == baseline
            != collect_amounts(df, 2)
        )


def rounded_usage_counts(mix):
    counts = Counter()
    for row in mix.amounts().where("size > 0").collect():
        counts[row.doc_id] += int(row.taken / row.size + 0.5)
    return counts


def test_document_repeats_match_rounded_usage_counts(spark, rows):
    df = with_clashing_columns(create_local_table(spark, rows[1:], SCHEMA))
    mix = mix_sources(df, weights_by_name({"a": 50}, default=1), scale=0.6)
    mixed_df = mix.documents()
    expected_counts = rounded_usage_counts(mix)
    assert mixed_df.dtypes == df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts and set(
        expected_counts.values()
    ) == {0, 1, 2}


@pytest.mark.parametrize("scale", [0.02, 1.0, 2.4])
def test_document_repeats_over_multiple_epochs_without_broadcast(
    spark, rows, as_if_large, scale
):
    df = with_clashing_columns(create_local_table(spark, rows, SCHEMA))
    mix = mix_sources(
        df, round_robin_weights([5, 2, 1]), scale, max_repeats=3, block_words=16, seed=7
    )
    assert Counter(
        row.doc_id for row in mix.documents().collect()
    ) == rounded_usage_counts(mix)


def test_most_documents_are_not_shuffled(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "'three short words' AS text", "string(id % 3) AS source"
    )
    ids = [row.doc_id for row in queries.standard_mix(df).documents().collect()]
    unshuffled_ids = ids[: int(0.95 * len(ids))]
    assert len(ids) == pytest.approx(7500, abs=50) and unshuffled_ids == sorted(
        unshuffled_ids
    )


@pytest.mark.parametrize("wordless", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, wordless):
    mix = queries.standard_mix(create_local_table(spark, wordless, SCHEMA))
    assert [(row.target, row.taken) for row in mix.amounts().collect()] == [
        (0.0, 0)
    ] * len(wordless)
    assert mix.documents().collect() == []


def test_query_meets_targets_without_python_udfs(spark, odd_dir, capsys):
    result_df = queries.source_mix(spark, odd_dir)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    pdf = result_df.toPandas().merge(
        pd.read_parquet(f"{odd_dir}/documents.parquet"), how="outer"
    )
    source_totals = pdf.groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert pdf.taken.notna().all() and source_totals.target.sum() == pytest.approx(
        1.5 * source_totals["size"].sum()
    )
    assert (source_totals.taken - source_totals.target).abs().max() <= 128
