"""Queries for ordinal encoding of string columns and for keeping codes consistent across tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators.encoding import (
    Dictionary,
    category_counts,
    find_code_mismatches,
    rank_categories,
)
from shelfcast.sources.scratch import new_output_location
from shelfcast.sources.tables import ROW_ID, read_table
from shelfcast.sources.versions import Versions


def _save_train_dictionary(spark: SparkSession, data_dir: str) -> Versions:
    store = Versions(spark, new_output_location(spark, "dictionary"))
    with store.publish() as folder:
        Dictionary.fit(read_table(spark, data_dir, "shelf_train"), folder)
    return store


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw train table's string columns, including identifiers, as ordinal codes in sort order."""
    table = read_table(spark, data_dir, "shelf_train")
    dictionary = Dictionary.fit(table)
    return dictionary.encode(table.select(ROW_ID, *dictionary.sizes))


def encode_with_train_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw test table's string columns using the saved train dictionary."""
    dictionary = Dictionary.load(
        spark, _save_train_dictionary(spark, data_dir).latest()
    )
    return dictionary.encode(
        read_table(spark, data_dir, "shelf_test").select(ROW_ID, *dictionary.sizes)
    )


def code_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values whose code differs, or is missing, when train and test are encoded separately."""
    return find_code_mismatches(
        read_table(spark, data_dir, "shelf_train"),
        read_table(spark, data_dir, "shelf_test"),
    )


def extend_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's unseen values to the saved train dictionary, and return it with new entries flagged."""
    store = _save_train_dictionary(spark, data_dir)
    train_dictionary = Dictionary.load(spark, store.latest())
    with store.publish() as folder:
        extended_dictionary = train_dictionary.extend(
            read_table(spark, data_dir, "shelf_feed"), folder
        )
    return extended_dictionary.table.withColumn(
        "is_new", col("code") >= train_dictionary.next_code()
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's distinct values with their sort position, frequency and column cardinality."""
    ranked = rank_categories(
        category_counts(read_table(spark, data_dir, "shelf_train"))
    )
    return ranked.select("column_name", "value", "position", "n", "cardinality")
