"""Skew-aware joins against lookup tables of any size.

A lookup's size is measured while it is written. Small lookups are broadcast. Large lookups use
a shuffle join in which hot keys, including null, are salted across a number of tasks
proportional to their row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from shelfcast.functions.sql_text import quote_identifier
from shelfcast.operators.skew import HOT_KEY_SAMPLE_HITS, find_hot_key_hashes
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_local_table

BROADCAST_SETTING = "spark.shelfcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
# Spark scans a map literal linearly, so inlining only pays off up to this size (a few dozen rows).
MAX_INLINE_BYTES = 2 * 2**10
# Caps both the number of salted keys and the number of salts per key, per shuffle partition.
# Any key beyond the cap has less than a quarter of the rows of an average partition.
SPLITS_PER_PARTITION = 4
WORD_BYTES = 8


class TableSize(NamedTuple):
    """The row count and estimated in-memory size of a materialized table."""

    rows: int
    bytes: int


def _row_bytes(df: DataFrame) -> Column:
    total_bytes = lit(WORD_BYTES * 2 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            total_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array<"):
            total_bytes += zeroifnull(
                octet_length(col(name).cast("string"))
                + 3 * WORD_BYTES * array_size(name)
            )
    return total_bytes


def _row_hash(df: DataFrame) -> Column:
    """Hash the whole row. Spark cannot hash maps, so they are cast to strings first."""
    columns = [(col(quote_identifier(name)), dtype) for name, dtype in df.dtypes]
    return F.hash(
        *(
            column.cast("string") if "map<" in dtype else column
            for column, dtype in columns
        )
    )


def write_and_measure(
    df: DataFrame,
    conditions: dict[str, Column],
    columns: Sequence[str],
    path: str | None = None,
) -> tuple[DataFrame, dict[str, TableSize]]:
    """Materialize a DataFrame and, in the same pass, measure ``columns`` for the rows matching each named condition."""
    row_bytes = _row_bytes(df.select(*columns))
    metrics = []
    for index, condition in enumerate(conditions.values()):
        metrics.append(count_if(condition).alias(f"rows_{index}"))
        metrics.append(F.sum(when(condition, row_bytes)).alias(f"bytes_{index}"))
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *metrics), path)
    observed = observation.get
    return materialized_df, {
        name: TableSize(observed[f"rows_{i}"], observed[f"bytes_{i}"] or 0)
        for i, name in enumerate(conditions)
    }


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its join keys and size."""

    table: DataFrame
    keys: Sequence[str]
    size: TableSize

    @classmethod
    def store(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Write the DataFrame to scratch space and measure its size."""
        materialized_df, sizes = write_and_measure(df, {"all": lit(True)}, df.columns)
        return cls(materialized_df, keys, sizes["all"])

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.size.bytes <= int(
            self.table.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def attach(self, df: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Left-join the lookup's non-key columns onto ``df``. Null keys never match.

        ``keys_from`` is a cheaper DataFrame with the same keys as ``df``, such as the input to a
        chain of joins. If given, it is used to detect hot keys.
        """
        keys = list(self.keys)
        if self.is_small:
            return df.join(broadcast(self.table), keys, "left")
        hot_keys = self._hot_keys(df if keys_from is None else keys_from)
        if not hot_keys:
            return df.join(self.table, keys, "left")

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            salt_counts_df = broadcast(
                create_local_table(
                    input_df.sparkSession, hot_keys, "_hot_hash long, _salts int"
                )
            )
            joined_df = input_df.join(
                salt_counts_df, self._key_hash() == col("_hot_hash"), "left"
            )
            return joined_df.withColumn("_salt", salt).drop("_hot_hash", "_salts")

        num_salts = coalesce("_salts", lit(1))
        salted_df = add_salt(df, pmod(_row_hash(df), num_salts))
        replicated_lookup_df = add_salt(
            self.table, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_lookup_df, [*keys, "_salt"], "left").drop(
            "_salt"
        )

    def _key_hash(self) -> Column:
        """Hash the join keys, cast to the lookup's types so that both sides of the join hash consistently."""
        dtypes = dict(self.table.dtypes)
        return xxhash64(
            *(col(quote_identifier(key)).try_cast(dtypes[key]) for key in self.keys)
        )

    def _hot_keys(self, df: DataFrame) -> list[tuple[int, int]]:
        """Return the key hash and number of salts for each of the hottest keys in ``df``."""
        max_splits = SPLITS_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_key_counts = (
            find_hot_key_hashes(df, self._key_hash())
            .orderBy(desc("count"))
            .take(max_splits)
        )
        return [
            (
                key_hash,
                min(max_splits, SPLITS_PER_PARTITION * hits // HOT_KEY_SAMPLE_HITS),
            )
            for key_hash, hits in hot_key_counts
        ]


@dataclass(frozen=True)
class InlineLookup(Lookup):
    """A tiny lookup whose key-value ``entries`` are inlined as a map literal, so using it triggers no Spark job."""

    entries: Sequence[tuple]

    @staticmethod
    def suits(lookup: Lookup) -> bool:
        """Return whether the lookup can be inlined: tiny, single-key, and with types that round-trip through Python."""
        is_tiny = lookup.is_small and 0 < lookup.size.bytes <= MAX_INLINE_BYTES
        has_supported_types = all(
            isinstance(field.dataType, StringType | NumericType)
            for field in lookup.table.schema
        )
        return is_tiny and has_supported_types and len(lookup.keys) == 1

    def attach(self, df: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Add the value column. If the key types differ, fall back to a join, which coerces them."""
        key_field, value_field = fields = self.table.schema.fields
        if df.schema[key_field.name].dataType != key_field.dataType:
            return super().attach(df, keys_from)
        literals = [
            lit(item).cast(field.dataType)
            for entry in self.entries
            for item, field in zip(entry, fields)
        ]
        return df.withColumn(
            value_field.name,
            try_element_at(
                create_map(*literals), col(quote_identifier(key_field.name))
            ),
        )


def build_lookups_by_part(
    df: DataFrame,
    part_column: str,
    column_mappings: Mapping[str, Mapping[str, str]],
    sizes: Mapping[str, TableSize],
) -> dict[str, Lookup]:
    """Split a materialized table into lookups by ``part_column``. All inline lookups are collected in one scan.

    For each lookup, ``column_mappings`` maps its unique keys, followed by its value column, to their names in ``df``.
    """
    lookups = {}
    for name, column_mapping in column_mappings.items():
        lookup_df = (
            df.filter(col(part_column) == name)
            .select(*column_mapping.values())
            .toDF(*column_mapping)
        )
        lookups[name] = Lookup(lookup_df, list(column_mapping)[:-1], sizes[name])
    inlinable_lookups = {
        name: lookup for name, lookup in lookups.items() if InlineLookup.suits(lookup)
    }
    collected_rows = (
        df.filter(col(part_column).isin(*inlinable_lookups)).collect()
        if inlinable_lookups
        else []
    )
    for name, lookup in inlinable_lookups.items():
        entries = [
            tuple(row[column] for column in column_mappings[name].values())
            for row in collected_rows
            if row[part_column] == name
        ]
        lookups[name] = InlineLookup(lookup.table, lookup.keys, lookup.size, entries)
    return lookups
