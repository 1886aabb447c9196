"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage reads the previous stage's full output from Parquet in shared storage, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns,
regardless of their names, and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.queries import (
    MIN_QUALITY_SCORE,
    quality_classifier,
    shard_manifest,
    standard_mix,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and blank texts. Duplicates get the same result."""
    return quality_classifier(spark, docs, sf_dir).keep_good(docs, MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is at least 5% benchmark passages. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the mixture weights, dropping rows with no words. A null source counts as its own source."""
    return standard_mix(docs).documents()


def write_training_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write every row, including duplicates, to a unique position in the shards and return the manifest."""
    return shard_manifest(spark, docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", write_training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the shard manifest."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
