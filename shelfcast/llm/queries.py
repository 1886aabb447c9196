"""Predefined corpus queries. Each takes a SparkSession and a data directory, and reads its input tables in full."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from shelfcast.llm.chat import format_conversations
from shelfcast.llm.decontamination import find_overlaps
from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.mixing import MixPlan, mix_sources, round_robin_weights
from shelfcast.llm.personal_data import PersonalDataTagger
from shelfcast.llm.personal_patterns import BASE_KINDS
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.secret_scan import BASE_RULES, SecretScanner
from shelfcast.llm.sharding import write_shards
from shelfcast.llm.spans import span_summary_columns
from shelfcast.llm.top_k import quantize, top_inner_products
from shelfcast.llm.toxicity import ToxicityClassifier
from shelfcast.sources.scratch import new_output_location
from shelfcast.sources.tables import read_table

MIN_TOXIC_SCORE = 0.5
MIN_QUALITY_SCORE = 0.7
SHARDS = 8


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _predictions(scored: DataFrame, held_out: Column, min_score: float) -> DataFrame:
    predicted = (col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. Labels for 20% of the ids are held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    classifier = ToxicityClassifier.fit(
        documents, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _predictions(classifier.score(documents), held_out, MIN_TOXIC_SCORE)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _is_quality_holdout() -> Column:
    return _in_fold(2, 4)


def quality_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier on the documents. Labels for 25% of the ids are held out."""
    return QualityClassifier.fit(
        documents,
        _read_training_labels(spark, data_dir, "quality", _is_quality_holdout()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality_classifier(spark, documents, data_dir).score(documents)
    return _predictions(scored, _is_quality_holdout(), MIN_QUALITY_SCORE)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with their training spans, dropping any that are a prefix of a longer one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, with vectors quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def shard_manifest(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write the documents as shuffled shards to the shared directory, and return a manifest of the written rows.

    ``law`` is the quantity balanced across shards. ``grown_shard`` is null because adding a shard reassigns all rows.
    """
    written = write_shards(documents, new_output_location(spark, "shards"), SHARDS)
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return written.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and position across eight shuffled shards balanced by row count."""
    return shard_manifest(spark, read_table(spark, data_dir, "documents"))


def standard_mix(documents: DataFrame, **options) -> MixPlan:
    """Plan a mix of 1.5x the corpus word count, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return mix_sources(
        documents,
        round_robin_weights([5, 2, 1]),
        scale=1.5,
        max_repeats=2,
        shards=SHARDS,
        **options
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return standard_mix(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    ).amounts()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials found in each document."""
    scanned = SecretScanner().scan(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *span_summary_columns([rule.kind for rule in BASE_RULES])
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII found in each document."""
    documents = read_table(spark, data_dir, "documents")
    return (
        PersonalDataTagger.from_corpus(documents)
        .scan(documents)
        .select("doc_id", *span_summary_columns(BASE_KINDS))
    )
