"""Queries that run a streaming job over all available input and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import retail
from shelfcast.plans.training import Trainer, load_predictor, publish_predictor
from shelfcast.sources.scratch import new_output_location
from shelfcast.sources.tables import read_table, create_local_table, stream_table
from shelfcast.streaming.feed import (
    FeedCleaner,
    CurrentRowsUpserter,
    DailyMissingCounter,
    WeightLookupUpdater,
)
from shelfcast.streaming.models import IncrementalRidgeTrainer, StreamScorer


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "shelf_feed", retail.FEED_SCHEMA)


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed messages and impute their missing values with lookups from the training table."""
    job = FeedCleaner(spark, new_output_location(spark, "clean_feed"))
    job.start(
        _read_feed_stream(spark, data_dir), read_table(spark, data_dir, "shelf_train")
    ).awaitTermination()
    return job.read()


def stream_upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table after upserting the feed's new and corrected rows."""
    job = CurrentRowsUpserter(spark, new_output_location(spark, "current_rows"))
    job.start(
        _read_feed_stream(spark, data_dir), read_table(spark, data_dir, "shelf_train")
    ).awaitTermination()
    return job.read()


def stream_missing_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's missing size, weight and visibility values per event date and outlet."""
    job = DailyMissingCounter(spark, new_output_location(spark, "missing_by_day"))
    job.start(_read_feed_stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_weight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-to-weight lookup after the feed's corrections have replaced earlier weights."""
    job = WeightLookupUpdater(spark, new_output_location(spark, "weight_lookup"))
    job.start(
        _read_feed_stream(spark, data_dir), read_table(spark, data_dir, "shelf_train")
    ).awaitTermination()
    return job.read()


def stream_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of numeric test rows with a saved ridge model."""
    output_path = new_output_location(spark, "stream_scores")
    publish_predictor(
        spark, Trainer(read_table(spark, data_dir, "model_train")).fit(), output_path
    )
    job = StreamScorer(spark, output_path, load_predictor(spark, output_path, "ridge"))
    job.start(
        stream_table(spark, data_dir, "model_test", retail.ENCODED_SCHEMA)
    ).awaitTermination()
    return job.read()


def stream_ridge_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge incrementally on streamed numeric training rows and return the scaler statistics and weights."""
    job = IncrementalRidgeTrainer(
        spark, new_output_location(spark, "ridge_refit"), identifiers=retail.IDENTIFIERS
    )
    job.start(
        stream_table(spark, data_dir, "model_train", retail.ENCODED_LABELLED_SCHEMA)
    ).awaitTermination()
    predictor, rows = job.predictor(), []
    if predictor:
        scaler, model = predictor.scaler, predictor.model
        terms = zip(scaler.features, scaler.means, scaler.scales, model.weights)
        rows = [
            (*term, scaler.rows)
            for term in [*terms, ("intercept", None, None, model.intercept)]
        ]
    return create_local_table(
        spark, rows, "term string, mean double, scale double, weight double, n bigint"
    )
