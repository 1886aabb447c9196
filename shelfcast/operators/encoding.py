"""Ordinal encoding of string columns.

A value's code is its rank among the column's distinct values in code point order. The cardinality of
identifier columns grows with the data, so the dictionary is a distributed table, ranked across tasks
and applied with a join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StringType

from shelfcast.concurrency import map_jobs
from shelfcast.operators.lookups import (
    TableSize,
    build_lookups_by_part,
    write_and_measure,
)
from shelfcast.operators.ranking import with_row_numbers
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import get_data_columns, require_columns

ENTRY_KEY_COLUMNS = ["column_name", "value"]
CODES_SCHEMA = "column_name string, value string, code bigint"


def category_counts(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the row count ``n`` of each non-null value in ``columns`` (by default, the string columns)."""
    columns = list(columns or get_data_columns(table, StringType))
    require_columns(table, columns)
    return (
        table.unpivot([], columns, *ENTRY_KEY_COLUMNS)
        .dropna()
        .groupBy(*ENTRY_KEY_COLUMNS)
        .agg(count("*").alias("n"))
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Add each value's 0-based ``position`` in its column, and the column's ``cardinality``."""
    ranked = with_row_numbers(counts, "column_name", ["value"])
    return ranked.withColumnsRenamed({"before": "position", "total": "cardinality"})


def find_code_mismatches(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the values that the two tables would encode differently, or that appear in only one of them."""
    columns = get_data_columns(train, StringType)

    def compute_codes(split: tuple[str, DataFrame]) -> DataFrame:
        name, table = split
        ranked = rank_categories(category_counts(table, columns))
        return ranked.select(
            *ENTRY_KEY_COLUMNS,
            col("position").alias(f"{name}_code"),
            col("n").alias(f"{name}_rows"),
        )

    train_codes, test_codes = map_jobs(
        train.sparkSession, compute_codes, [("train", train), ("test", test)]
    )
    return (
        train_codes.join(test_codes, ENTRY_KEY_COLUMNS, "full")
        .filter(~col("train_code").eqNullSafe(col("test_code")))
        .select(
            *ENTRY_KEY_COLUMNS, "train_code", "test_code", "train_rows", "test_rows"
        )
        .fillna(0, ["train_rows", "test_rows"])
    )


@dataclass(frozen=True)
class Dictionary:
    """A persisted (column_name, value, code) lookup table, with size statistics for each encoded column."""

    table: DataFrame
    sizes: Mapping[str, TableSize]

    @classmethod
    def fit(cls, table: DataFrame, folder: str | None = None) -> "Dictionary":
        """Build a dictionary for all string columns of the table and save it to ``folder``."""
        columns = get_data_columns(table, StringType)
        ranked = rank_categories(category_counts(table, columns))
        return cls._store(
            ranked.select(*ENTRY_KEY_COLUMNS, col("position").alias("code")),
            columns,
            folder,
        )

    @classmethod
    def _store(
        cls, codes: DataFrame, columns: Sequence[str], folder: str | None
    ) -> "Dictionary":
        folder = folder or new_scratch_path(codes.sparkSession)
        column_filters = {column: col("column_name") == column for column in columns}
        stored, sizes = write_and_measure(
            codes, column_filters, ["value", "code"], f"{folder}/codes"
        )
        write_json(codes.sparkSession, f"{folder}/sizes.json", sizes)
        return cls(stored, sizes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Dictionary":
        """Load the dictionary saved in ``folder``."""
        sizes = {
            column: TableSize(*size)
            for column, size in read_json(spark, f"{folder}/sizes.json").items()
        }
        return cls(spark.read.schema(CODES_SCHEMA).parquet(f"{folder}/codes"), sizes)

    def next_code(self) -> Column:
        """Return an expression for the first unused code of the column named in ``column_name``."""
        cases = (
            when(col("column_name") == column, size.rows)
            for column, size in self.sizes.items()
        )
        return coalesce(*cases).cast("bigint")

    def extend(self, table: DataFrame, folder: str | None = None) -> "Dictionary":
        """Return a new dictionary with the table's unseen values appended. Existing codes are unchanged."""
        unseen = category_counts(table, list(self.sizes)).join(
            self.table, ENTRY_KEY_COLUMNS, "left_anti"
        )
        new_codes = rank_categories(unseen).select(
            *ENTRY_KEY_COLUMNS, (self.next_code() + col("position")).alias("code")
        )
        return self._store(self.table.unionByName(new_codes), list(self.sizes), folder)

    def encode(self, table: DataFrame) -> DataFrame:
        """Replace strings with their codes, as doubles. Nulls are preserved; unseen values get the first unused code."""
        require_columns(table, self.sizes)
        column_mappings = {
            column: {column: "value", "_code": "code"} for column in self.sizes
        }
        lookups = build_lookups_by_part(
            self.table, "column_name", column_mappings, self.sizes
        )
        encoded = table
        # Join the smallest dictionaries first, so that most strings are already encoded before any shuffle.
        for column, size in sorted(
            self.sizes.items(), key=lambda entry: entry[1].bytes
        ):
            code = when(col(column).isNotNull(), coalesce("_code", lit(size.rows)))
            encoded = (
                lookups[column]
                .attach(encoded, keys_from=table)
                .withColumn(column, code.cast("double"))
                .drop("_code")
            )
        return encoded.select(*table.columns)

    def categories_before_and_after(self, other: DataFrame | None = None) -> DataFrame:
        """Return each column's distinct count before and after encoding, for the fitted table or ``other``."""
        entries = self.table
        if other is not None:
            entries = category_counts(other, list(self.sizes)).join(
                self.table, ENTRY_KEY_COLUMNS, "left"
            )
        any_unseen = F.max(col("code").isNull()).cast("bigint")
        return entries.groupBy("column_name").agg(
            count("*").alias("categories_before"),
            (count("code") + any_unseen).alias("categories_after"),
        )
