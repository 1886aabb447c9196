"""End-to-end tests that verify the effect of each corpus pipeline stage."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_local_table
from tests.llm.corpora import documents, generate_text, with_clashing_columns


@pytest.fixture
def corpus(spark, tmp_path):
    """Build a corpus of clean documents (IDs 0-199), corrupted ones (200-299), duplicates, a benchmark leak and edge cases."""
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 100) for _ in range(200)]
    question = generate_text(rng, 30)
    texts = clean_texts + [
        generate_text(rng, 100).replace(" ", "### ") for _ in range(100)
    ]
    texts += [
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(rng, 70)} {question}",
        None,
        "",
        clean_texts[2],
        generate_text(rng, 100),
    ]
    labels_df = create_local_table(
        spark,
        [(doc_id, int(doc_id < 200)) for doc_id in range(300)],
        "doc_id long, quality int",
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    create_local_table(
        spark, [(1, question)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    df = documents(spark, texts, [*range(305), 2, None])
    return with_clashing_columns(
        df.withColumn("source", when(col("doc_id") % 4 == 0, "web"))
    )


def test_each_stage_removes_only_expected_documents(spark, corpus, tmp_path):
    df, ids_by_stage = corpus, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == corpus.dtypes
        df = materialize(stage(spark, df, str(tmp_path)))
        ids_by_stage[name] = Counter(
            row.doc_id for row in df.select("doc_id").collect()
        )
    clean_ids = Counter([*range(200), None])
    assert ids_by_stage["quality"] == clean_ids + Counter([300, 301, 302, 2])
    assert (
        ids_by_stage["near_duplicates"] == clean_ids + Counter([302])
        and ids_by_stage["decontamination"] == clean_ids
    )
    assert (
        ids_by_stage["mixing"].total() == pytest.approx(1.5 * clean_ids.total(), abs=3)
        and max(ids_by_stage["mixing"].values()) == 2
    )
    assert (
        all(ids_by_stage["mixing"][doc_id] == 2 for doc_id in range(0, 200, 4))
        and ids_by_stage["sharding"] == ids_by_stage["mixing"]
    )


def test_empty_corpus_produces_empty_output(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_tables_produce_balanced_deduplicated_high_quality_shards(
    spark, odd_dir
):
    shards_pdf = corpus_pipeline.run(spark, odd_dir).toPandas()
    assert (
        shards_pdf.shard.value_counts().agg(lambda counts: counts.max() - counts.min())
        <= 1
    )
    assert (
        shards_pdf.groupby(["size", "text_crc32"]).doc_id.nunique().max() == 1
        and shards_pdf.doc_id.nunique() > 500
    )
    assert (
        shards_pdf.merge(pd.read_parquet(f"{odd_dir}/labels.parquet")).quality.mean()
        > 0.98
    )
