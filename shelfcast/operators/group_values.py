"""Per-group statistics for imputation: mode, first value, unanimous value and median.

Each statistic handles several groupings, called levels, in one scan. It expects missing values
to be null, and returns ``fill_level``, the key columns (null where a level does not use them),
``fill_value`` and ``support``, the non-null row count. Rows with a null key are excluded from
the levels that use that key.

Modes, ranges and unanimous values give the same results on the pre-aggregated output of ``count_combinations``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    min_by,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    when,
)

from shelfcast.operators.ranking import split_skewed_groups, values_at_quantiles
from shelfcast.operators.skew import KEY_HASH
from shelfcast.sources.tables import ROW_ID

LEVEL = "fill_level"
VALUE = "fill_value"
SUPPORT = "support"
ROW_COUNT_COLUMN = "_repeats"
# The relative rank error is the reciprocal of this value.
MEDIAN_SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class GroupingLevel:
    """A named set of grouping keys. Groups need at least ``min_support`` non-null values to be used."""

    name: str
    keys: tuple[str, ...] = ()
    min_support: int = 1


def single_column_levels(*columns: str) -> tuple[GroupingLevel, ...]:
    """Create one level per column, named after that column."""
    return tuple(GroupingLevel(column, (column,)) for column in columns)


def key_columns(levels: Sequence[GroupingLevel]) -> list[str]:
    """Return the deduplicated key columns of all levels, in order."""
    return list(dict.fromkeys(key for level in levels for key in level.keys))


def has_non_null_keys(levels: Sequence[GroupingLevel]) -> Column:
    """Return whether all keys of a result row's level are non-null."""
    condition = lit(True)
    for level in levels:
        for key in level.keys:
            condition &= (col(LEVEL) != level.name) | col(key).isNotNull()
    return condition


def has_min_support(levels: Sequence[GroupingLevel], rows: str = SUPPORT) -> Column:
    """Return whether a result row meets its level's ``min_support``."""
    min_support = coalesce(
        *(when(col(LEVEL) == level.name, level.min_support) for level in levels)
    )
    return col(rows) >= min_support


def _aggregate_levels(
    table: DataFrame,
    levels: Sequence[GroupingLevel],
    extra_keys: list[str],
    *aggregates: Column
) -> DataFrame:
    """Aggregate by each level's keys plus ``extra_keys``, keeping groups with null keys."""
    keys = key_columns(levels)
    if len(levels) == 1:
        return table.groupBy(lit(levels[0].name).alias(LEVEL), *keys, *extra_keys).agg(
            *aggregates
        )
    grouping_ids = [
        sum(2**bit for bit, key in enumerate(reversed(keys)) if key not in level.keys)
        for level in levels
    ]
    level_name = coalesce(
        *(
            when(F.grouping_id() == grouping_id, level.name)
            for grouping_id, level in zip(grouping_ids, levels)
        )
    )
    grouping_sets = [[*extra_keys, *level.keys] for level in levels]
    return table.groupingSets(grouping_sets, *extra_keys, *keys).agg(
        level_name.alias(LEVEL), *aggregates
    )


def _non_null_values(table: DataFrame, column: str) -> DataFrame:
    return table.withColumn(VALUE, col(column)).filter(col(VALUE).isNotNull())


def _repeats(table: DataFrame) -> Column:
    return col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in table.columns else lit(1)


def count_combinations(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of the columns, including nulls, with its row count in ``_repeats``."""
    return table.groupBy(*columns).agg(F.sum(_repeats(table)).alias(ROW_COUNT_COLUMN))


def _value_counts(
    table: DataFrame, column: str, levels: Sequence[GroupingLevel]
) -> DataFrame:
    counts_df = _aggregate_levels(
        _non_null_values(table, column),
        levels,
        [VALUE],
        F.sum(_repeats(table)).alias("_count"),
    )
    return counts_df.filter(has_non_null_keys(levels))


def modes(table: DataFrame, column: str, levels: Sequence[GroupingLevel]) -> DataFrame:
    """Return each group's most frequent value and ``distinct_values`` count. Ties go to the smallest value."""
    return (
        _value_counts(table, column, levels)
        .groupBy(LEVEL, *key_columns(levels))
        .agg(
            F.min(struct(-col("_count"), VALUE))[VALUE].alias(VALUE),
            F.sum("_count").alias(SUPPORT),
            count("*").alias("distinct_values"),
        )
        .filter(has_min_support(levels))
    )


def first_values(
    table: DataFrame, column: str, levels: Sequence[GroupingLevel]
) -> DataFrame:
    """Return each group's first non-null value by row ID, with that ID as ``source_row_id``."""
    first_values_df = _aggregate_levels(
        _non_null_values(table, column),
        levels,
        [],
        min_by(VALUE, ROW_ID).alias(VALUE),
        count("*").alias(SUPPORT),
        F.min(ROW_ID).alias("source_row_id"),
    )
    return first_values_df.filter(has_non_null_keys(levels) & has_min_support(levels))


def value_ranges(
    table: DataFrame, column: str, levels: Sequence[GroupingLevel]
) -> DataFrame:
    """Return each group's ``lowest`` and ``highest`` value, support and null count (``gaps``), keeping null keys."""
    weighted_df = table.select(
        *key_columns(levels),
        col(column).alias(VALUE),
        _repeats(table).alias(ROW_COUNT_COLUMN)
    )
    if (
        dict(weighted_df.dtypes)[VALUE] == "string"
        and ROW_COUNT_COLUMN not in table.columns
    ):
        # String min/max needs a sort aggregate, so deduplicate with a hash aggregate first.
        weighted_df = count_combinations(weighted_df, [*key_columns(levels), VALUE])
    is_null = col(VALUE).isNull()
    return _aggregate_levels(
        weighted_df,
        levels,
        [],
        F.min(VALUE).alias("lowest"),
        F.max(VALUE).alias("highest"),
        F.sum(when(is_null, 0).otherwise(col(ROW_COUNT_COLUMN))).alias(SUPPORT),
        F.sum(when(is_null, col(ROW_COUNT_COLUMN)).otherwise(0)).alias("gaps"),
    )


def unanimous_values(
    table: DataFrame, column: str, levels: Sequence[GroupingLevel]
) -> DataFrame:
    """Return the groups with exactly one distinct non-null value, along with that value."""
    return (
        value_ranges(table.filter(col(column).isNotNull()), column, levels)
        .filter(
            has_non_null_keys(levels)
            & has_min_support(levels)
            & (col("lowest") == col("highest"))
        )
        .select(LEVEL, *key_columns(levels), col("lowest").alias(VALUE), SUPPORT)
    )


def _explode_levels(
    non_null_df: DataFrame, levels: Sequence[GroupingLevel]
) -> DataFrame:
    """Emit each row once per level whose keys are non-null, setting the keys that level does not use to null."""
    keys = key_columns(levels)
    exploded_df = non_null_df.withColumn(
        LEVEL, explode(lit([level.name for level in levels]))
    )
    levels_by_key = {
        key: [level.name for level in levels if key in level.keys] for key in keys
    }
    masked_keys = [
        when(col(LEVEL).isin(levels_by_key[key]), col(key)).alias(key) for key in keys
    ]
    return exploded_df.select(
        ROW_ID, LEVEL, *masked_keys, col(VALUE).cast("double")
    ).filter(has_non_null_keys(levels))


def _contains_median(before: Column, rows: Column, total: Column) -> Column:
    return total.between(2 * before, 2 * (before + rows))


def _midpoint(low: Column, high: Column) -> Column:
    return when(low == high, low).otherwise(low / 2 + high / 2).alias(VALUE)


def medians(
    table: DataFrame, column: str, levels: Sequence[GroupingLevel]
) -> DataFrame:
    """Compute exact medians, averaging the two middle values when the count is even.

    Groups that fit in a single task are sorted there, after one shuffle. The median of a skewed
    group is located by counting, so one group may be as large as the whole table.
    """
    group_keys = [LEVEL, *key_columns(levels)]
    small_groups_df, skewed_groups_df = split_skewed_groups(
        _explode_levels(_non_null_values(table, column), levels), group_keys
    )
    # A window sorts once, whereas collecting the values of many groups sorts and serializes them twice.
    value_window = Window.partitionBy(KEY_HASH, *group_keys).orderBy(VALUE)
    group_size = count("*").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    window_columns = {
        SUPPORT: group_size,
        "_place": row_number().over(value_window),
        "_next": lead(VALUE).over(value_window),
    }
    lower_median_df = (
        small_groups_df.repartition(KEY_HASH)
        .withColumns(window_columns)
        .filter(col("_place") == shiftright(col(SUPPORT) + 1, 1))
    )
    upper_median = when(col(SUPPORT) % 2 == 0, col("_next")).otherwise(col(VALUE))
    result_df = lower_median_df.select(
        *group_keys, _midpoint(col(VALUE), upper_median), SUPPORT
    )
    if skewed_groups_df is not None:
        middle_values = values_at_quantiles(
            skewed_groups_df, group_keys, VALUE, _contains_median
        ).groupBy(*group_keys)
        result_df = result_df.unionByName(
            middle_values.agg(
                _midpoint(F.min(VALUE), F.max(VALUE)), F.max("total").alias(SUPPORT)
            )
        )
    return result_df.filter(has_min_support(levels))


def approximate_medians(
    table: DataFrame, column: str, levels: Sequence[GroupingLevel]
) -> DataFrame:
    """Estimate medians within 0.1% rank error using mergeable sketches, with one shuffle and no sort."""
    median = percentile_approx(VALUE, 0.5, MEDIAN_SKETCH_ACCURACY)
    medians_df = _aggregate_levels(
        _non_null_values(table, column),
        levels,
        [],
        median.alias(VALUE),
        count("*").alias(SUPPORT),
    )
    return medians_df.filter(has_non_null_keys(levels) & has_min_support(levels))
