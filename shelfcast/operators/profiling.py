"""Profile a table's missing values and the columns that could be used to impute them."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, NumericType

from shelfcast.functions.missing import nan_to_null, zero_to_null
from shelfcast.operators.group_values import (
    LEVEL,
    SUPPORT,
    VALUE,
    single_column_levels,
    has_non_null_keys,
    modes,
    unanimous_values,
    value_ranges,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import (
    get_data_columns,
    require_columns,
    create_local_table,
)

PAIR = ["target", "predictor"]
MIXED_GROUP_SAMPLE = 10
# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def mark_missing(table: DataFrame, zero_means_missing: Sequence[str] = ()) -> DataFrame:
    """Replace NaN with null in all data columns, and zero with null in the ``zero_means_missing`` columns."""
    require_columns(table, zero_means_missing)
    nan_replacements = {
        name: nan_to_null(col(name)) for name in get_data_columns(table, FractionalType)
    }
    return table.withColumns(
        {
            **nan_replacements,
            **{name: zero_to_null(col(name)) for name in zero_means_missing},
        }
    )


def union_splits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, adding each table's name as a leading ``split_name`` column."""
    tagged_dfs = [
        table.select(lit(name).alias("split_name"), "*")
        for name, table in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def count_nulls(table: DataFrame) -> DataFrame:
    """Return each data column's null count as ``missing_rows``, along with the table's ``total_rows``."""
    columns = get_data_columns(table)
    counts = table.agg(
        count("*").alias("total_rows"), *(count(name).alias(name) for name in columns)
    )
    return counts.unpivot("total_rows", columns, "column_name", "known_rows").select(
        "column_name",
        (col("total_rows") - col("known_rows")).alias("missing_rows"),
        "total_rows",
    )


def estimate_cardinalities(tables: Mapping[str, DataFrame], combined: str) -> DataFrame:
    """Return non-null and approximate distinct counts per table and column, scanning each table once.

    Columns present in every table get an extra row, labelled ``combined``, computed by merging their HLL sketches.
    """

    def build_sketch(name: str) -> Column:
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            count(name).alias("known"),
            hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch"),
        ).alias(name)

    columns = {split: get_data_columns(table) for split, table in tables.items()}
    sketches = union_splits(
        {
            split: table.agg(*map(build_sketch, columns[split])).unpivot(
                [], columns[split], "column_name", "summary"
            )
            for split, table in tables.items()
        }
    )
    return (
        sketches.withColumn("split_name", explode(array("split_name", lit(combined))))
        .groupBy("split_name", "column_name")
        .agg(
            F.sum("summary.known").alias("known_rows"),
            hll_sketch_estimate(hll_union_agg("summary.sketch")).alias(
                "distinct_estimate"
            ),
            count("*").alias("tables"),
        )
        .filter((col("split_name") != combined) | (col("tables") == len(tables)))
        .drop("tables")
    )


def key_conflicts(table: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """For each target column, return the key values that map to more than one distinct non-null value."""
    reports = [
        modes(table, target, single_column_levels(key))
        .filter(col("distinct_values") > 1)
        .select(
            lit(target).alias("target"),
            col(key).cast("string").alias("key_value"),
            "distinct_values",
        )
        for target, key in keys.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _text_and_number_columns(
    table: DataFrame, columns: Sequence[str], prefix: str
) -> list[Column]:
    """Coalesce ``columns`` into a string and a double column, so that reports on any types share a schema.

    At most one of ``columns`` should be non-null in each row.
    """
    numeric_names = set(get_data_columns(table, NumericType))
    text_cols = [
        col(name).cast("string") for name in columns if name not in numeric_names
    ]
    numeric_cols = [
        col(name).cast("double") for name in columns if name in numeric_names
    ]
    return [
        coalesce(*text_cols, lit(None).cast("string")).alias(f"{prefix}_text"),
        coalesce(*numeric_cols, lit(None).cast("double")).alias(f"{prefix}_number"),
    ]


def find_unanimous_mappings(
    table: DataFrame, predictors: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each target, return the predictor values that map to exactly one target value."""
    reports = []
    for target, columns in predictors.items():
        mappings = unanimous_values(table, target, single_column_levels(*columns))
        reports.append(
            mappings.select(
                lit(target).alias("target"),
                col(LEVEL).alias("predictor"),
                *_text_and_number_columns(mappings, columns, "key"),
                *_text_and_number_columns(mappings, [VALUE], "value"),
                SUPPORT,
            )
        )
    return reduce(DataFrame.unionByName, reports)


def mixed_groups(
    table: DataFrame,
    predictors: Mapping[str, Sequence[str]],
    counts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Per target and predictor, report the groups with conflicting non-null values and count their nulls.

    Each pair gets a row for each of its first ten such groups in key order, or one row with ``sample_rank`` 0 if none.
    ``counts`` holds precomputed ``count_combinations`` results by target; those targets need no table scan.
    """
    range_dfs = []
    for target, columns in predictors.items():
        levels = single_column_levels(*columns)
        ranges = value_ranges((counts or {}).get(target, table), target, levels)
        range_dfs.append(
            ranges.select(
                lit(target).alias("target"),
                col(LEVEL).alias("predictor"),
                *_text_and_number_columns(ranges, columns, "sample"),
                (has_non_null_keys(levels) & (col("lowest") != col("highest"))).alias(
                    "is_mixed"
                ),
                "gaps",
            )
        )
    groups = materialize(
        reduce(DataFrame.unionByName, range_dfs).filter(
            col("is_mixed") | (col("gaps") > 0)
        )
    )
    totals = groups.groupBy(*PAIR).agg(
        count_if("is_mixed").alias("mixed_groups"),
        F.sum(when(col("is_mixed"), col("gaps"))).alias("missing_in_mixed"),
        F.sum("gaps").alias("missing_total"),
    )
    # Spark applies the rank limit within each task before the shuffle, so this window stays small.
    rank = row_number().over(
        Window.partitionBy(*PAIR).orderBy("sample_text", "sample_number")
    )
    sample = groups.filter("is_mixed").select(
        *PAIR, rank.alias("sample_rank"), "sample_text", "sample_number"
    )
    pairs = [
        (target, predictor)
        for target, columns in predictors.items()
        for predictor in columns
    ]
    return (
        create_local_table(table.sparkSession, pairs, "target string, predictor string")
        .join(sample.filter(col("sample_rank") <= MIXED_GROUP_SAMPLE), PAIR, "left")
        .join(totals, PAIR, "left")
        .fillna(0, ["sample_rank", "mixed_groups", "missing_in_mixed", "missing_total"])
    )
