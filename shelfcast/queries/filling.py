"""Queries that apply individual imputation strategies to the raw training table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from shelfcast.operators import group_values
from shelfcast.operators.fill_reports import FillTally, find_conflicting_keys
from shelfcast.operators.group_values import LEVEL, SUPPORT, VALUE, single_column_levels
from shelfcast.operators.imputation import (
    GIVEN,
    MISSING,
    Imputer,
    ImputationStep,
    source_column,
)
from shelfcast.plans import retail
from shelfcast.plans.retail import (
    ITEM,
    MEDIAN_LEVELS,
    OUTLET,
    OUTLET_TYPE,
    SALES,
    OUTLET_SIZE,
    VISIBILITY,
    WEIGHT,
)
from shelfcast.sources.scratch import new_output_location
from shelfcast.sources.tables import ROW_ID, read_table
from shelfcast.sources.versions import Versions

UNANIMOUS_FILLS = {column: [step] for column, step in retail.UNANIMOUS_STEPS.items()}


def _read_with_missing_marked(
    spark: SparkSession, data_dir: str, table_name: str = "shelf_train"
) -> DataFrame:
    return retail.RECIPE.mark_missing(read_table(spark, data_dir, table_name))


def _fit_and_fill(
    df: DataFrame, steps_by_column: Mapping[str, Sequence[ImputationStep]]
) -> DataFrame:
    return Imputer.fit(df, steps_by_column).fill_with_sources(df)


def _median_fills(*levels: str) -> dict[str, list[ImputationStep]]:
    return {
        VISIBILITY: [
            ImputationStep("median", tuple(MEDIAN_LEVELS[level] for level in levels))
        ]
    }


def _select_visibility_and_source(imputed_df: DataFrame) -> DataFrame:
    return imputed_df.select(
        ROW_ID, VISIBILITY, col(source_column(VISIBILITY)).alias("source")
    )


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null weight for each item and the ID of its source row."""
    first_weights_df = group_values.first_values(
        _read_with_missing_marked(spark, data_dir), WEIGHT, single_column_levels(ITEM)
    )
    return first_weights_df.select(ITEM, col(VALUE).alias(WEIGHT), "source_row_id")


def fill_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute sizes and weights with the first non-null value for the same outlet or item."""
    steps_by_column = {
        column: [ImputationStep("first", single_column_levels(key))]
        for column, key in retail.ENTITY_KEYS.items()
    }
    return _fit_and_fill(
        _read_with_missing_marked(spark, data_dir), steps_by_column
    ).select(ROW_ID, OUTLET_SIZE, WEIGHT)


def fill_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute sizes and weights with the outlet or item mode, and write conflicting keys to a separate output."""
    train_df = _read_with_missing_marked(spark, data_dir)
    imputer = Imputer.fit(
        train_df, {column: [step] for column, step in retail.KEY_MODE_STEPS.items()}
    )
    with Versions(
        spark, new_output_location(spark, "key_conflicts")
    ).publish() as version_dir:
        find_conflicting_keys(imputer).write.parquet(version_dir)
    return imputer.fill(train_df).select(ROW_ID, OUTLET_SIZE, WEIGHT)


def fill_deterministic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute only where a predictor's group has one distinct non-null value, and record the predictor used."""
    output_columns = []
    for column, prefix in (
        (OUTLET_SIZE, "size"),
        (WEIGHT, "weight"),
        (VISIBILITY, "visibility"),
    ):
        source = col(source_column(column))
        output_columns += [
            column,
            when(~source.isin(GIVEN, MISSING), source).alias(f"{prefix}_filled_by"),
        ]
    return _fit_and_fill(
        _read_with_missing_marked(spark, data_dir), UNANIMOUS_FILLS
    ).select(ROW_ID, *output_columns)


def deterministic_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each deterministic mapping, the rows it imputes and the nulls remaining after it."""
    train_df = _read_with_missing_marked(spark, data_dir)
    imputer = Imputer.fit(train_df, UNANIMOUS_FILLS)
    return (
        FillTally.of(imputer, imputer.fill_with_sources(train_df))
        .fill_counts()
        .withColumnRenamed("level", "predictor")
    )


def fill_global_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weights with the global mode."""
    imputed_df = _fit_and_fill(
        _read_with_missing_marked(spark, data_dir), {WEIGHT: [retail.OVERALL_MODE_STEP]}
    )
    return imputed_df.select(
        ROW_ID,
        WEIGHT,
        (~col(source_column(WEIGHT)).isin(GIVEN, MISSING)).alias("was_filled"),
    )


def group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact visibility medians at the item-outlet pair, item, outlet, outlet type and global levels."""
    medians_df = group_values.medians(
        _read_with_missing_marked(spark, data_dir),
        VISIBILITY,
        list(MEDIAN_LEVELS.values()),
    )
    return medians_df.select(
        col(LEVEL).alias("level"),
        coalesce(ITEM, OUTLET, OUTLET_TYPE, lit("")).alias("group_key"),
        when(col(LEVEL) == "pair", col(OUTLET)).otherwise("").alias("second_key"),
        col(SUPPORT).alias("n"),
        col(VALUE).alias("median"),
    )


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate visibility medians for the large groups: outlet, outlet type and global."""
    levels = [MEDIAN_LEVELS[level] for level in ("outlet", "outlet_type", "global")]
    return group_values.approximate_medians(
        _read_with_missing_marked(spark, data_dir), VISIBILITY, levels
    ).select(
        col(LEVEL).alias("level"),
        coalesce(OUTLET, OUTLET_TYPE, lit("")).alias("group_key"),
        col(SUPPORT).alias("n"),
        col(VALUE).alias("median"),
    )


def fill_hierarchical_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute visibility with the item-outlet median if it meets minimum support, otherwise the outlet median."""
    return _select_visibility_and_source(
        _fit_and_fill(
            _read_with_missing_marked(spark, data_dir), _median_fills("pair", "outlet")
        )
    )


def fill_five_level_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered visibility strings and impute nulls with the most granular median available."""
    return _select_visibility_and_source(
        _fit_and_fill(
            _read_with_missing_marked(spark, data_dir, "shelf_text"),
            _median_fills(*MEDIAN_LEVELS),
        )
    )


def median_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize median imputation in one row: null counts before and after, lookup sizes and the global median.

    A pair has a median only if its outlet has one, so the outlet level determines how many nulls
    are imputed, and only the global median has to be computed.
    """
    train_df = _read_with_missing_marked(spark, data_dir)
    lookup_level_names = ("pair", "item", "outlet")
    levels = [MEDIAN_LEVELS[level] for level in (*lookup_level_names, "global")]
    group_stats_df = group_values.value_ranges(train_df, VISIBILITY, levels)
    has_median = group_values.has_non_null_keys(levels) & group_values.has_min_support(
        levels
    )

    def sum_null_counts(condition):
        return coalesce(F.sum(when(condition, col("gaps"))), lit(0))

    missing_before = sum_null_counts(col(LEVEL) == "global")
    filled_count = sum_null_counts((col(LEVEL) == "outlet") & has_median)
    counts_df = group_stats_df.agg(
        missing_before.alias("missing_before"),
        filled_count.alias("filled_count"),
        (missing_before - filled_count).alias("missing_after"),
        *(
            count_if((col(LEVEL) == name) & has_median).alias(f"{name}_medians")
            for name in lookup_level_names
        ),
    )
    global_median_df = group_values.medians(
        train_df, VISIBILITY, [MEDIAN_LEVELS["global"]]
    ).select(VALUE)
    return counts_df.withColumn("global_median", global_median_df.scalar())


def visibility_sales_by_outlet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean shelf visibility and total sales per outlet type after imputing missing visibility."""
    imputed_df = _fit_and_fill(
        _read_with_missing_marked(spark, data_dir),
        {VISIBILITY: retail.RECIPE.fills[VISIBILITY]},
    )
    return imputed_df.groupBy(OUTLET_TYPE).agg(
        count("*").alias("n"),
        count_if(col(VISIBILITY).isNull()).alias("still_missing"),
        avg(VISIBILITY).alias("mean_visibility"),
        F.sum(SALES).alias("total_sales"),
    )
