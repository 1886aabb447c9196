"""Queries for the end-to-end cleaning job and its individual column rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.concurrency import map_jobs
from shelfcast.functions.missing import zero_to_null
from shelfcast.functions.numbers import parse_hand_keyed
from shelfcast.operators.fill_reports import FillTally, backtest
from shelfcast.operators.imputation import Imputer, source_column
from shelfcast.operators.precision import choose_float_type, cast_integers_to_floats
from shelfcast.operators.profiling import union_splits
from shelfcast.operators.splitting import stable_holdout
from shelfcast.plans.cleaning import clean_csv_lines, clean_table
from shelfcast.plans.retail import (
    FAT,
    ITEM,
    PRICE,
    RECIPE,
    SALES,
    OUTLET_SIZE,
    VISIBILITY,
    WEIGHT,
    YEAR,
)
from shelfcast.sources.scratch import new_output_location
from shelfcast.sources.tables import ROW_ID, read_table
from shelfcast.sources.versions import Versions

MASKED_FRACTION = 0.125


def clean_train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, relabel and encode the raw train table, and write the result for training."""
    raw = read_table(spark, data_dir, "shelf_train")
    return clean_table(
        raw, new_output_location(spark, "clean_train"), target=SALES
    ).table()


def clean_test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw test table using its own imputation statistics and category codes."""
    raw = read_table(spark, data_dir, "shelf_test")
    return clean_table(raw, new_output_location(spark, "clean_test")).table()


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw CSV files as train and test splits, and return their union."""
    splits = clean_csv_lines(
        read_table(spark, data_dir, "csv_lines"),
        new_output_location(spark, "clean_csv"),
    )
    cleaned = union_splits({name: split.table() for name, split in splits.items()})
    return cleaned.select(
        col(ROW_ID).alias("line_id"),
        *(name for name in cleaned.columns if name != ROW_ID),
    )


def _filled_train(spark: SparkSession, data_dir: str) -> tuple[Imputer, DataFrame]:
    raw = read_table(spark, data_dir, "shelf_train")
    imputer = RECIPE.fit(raw)
    return imputer, imputer.fill_with_sources(RECIPE.mark_missing(raw))


def null_counts_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each train column before imputation and after each of its five stages."""
    return FillTally.of(*_filled_train(spark, data_dir)).missing_by_stage()


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train row's size, weight and visibility after imputation, with the source of each value."""
    _, imputed_df = _filled_train(spark, data_dir)
    return imputed_df.select(
        ROW_ID,
        OUTLET_SIZE,
        col(source_column(OUTLET_SIZE)).alias("size_source"),
        WEIGHT,
        col(source_column(WEIGHT)).alias("weight_source"),
        VISIBILITY,
        col(source_column(VISIBILITY)).alias("visibility_source"),
    )


def fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of each imputation rule on a masked holdout of known values."""
    table = RECIPE.mark_missing(read_table(spark, data_dir, "shelf_train"))
    return backtest(table, RECIPE.fills, stable_holdout(MASKED_FRACTION))


def fill_test_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and relabel the test rows using saved train statistics, so that no test row affects another."""
    store = Versions(spark, new_output_location(spark, "fills"))
    with store.publish() as folder:
        RECIPE.fit(read_table(spark, data_dir, "shelf_train"), folder)
    return RECIPE.repair(
        read_table(spark, data_dir, "shelf_test"), Imputer.load(spark, store.latest())
    )


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero visibility with null, since any item that sells must occupy some shelf space."""
    visibility = col(VISIBILITY)
    return read_table(spark, data_dir, "shelf_train").select(
        ROW_ID,
        zero_to_null(visibility).alias(VISIBILITY),
        visibility.eqNullSafe(0.0).alias("was_zero"),
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered numbers as doubles, returning null for unparseable values."""
    parsed_columns = [
        parse_hand_keyed(col(name)).alias(name)
        for name in (WEIGHT, VISIBILITY, PRICE, SALES)
    ]
    return read_table(spark, data_dir, "shelf_text").select(ROW_ID, *parsed_columns)


def fix_fat_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the fat content labels, and label non-food items as 'Inedible'."""
    return RECIPE.relabel(read_table(spark, data_dir, "shelf_train")).select(
        ROW_ID, ITEM, FAT
    )


def precision_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw table's year to floating point, using 32 bits only if the whole table fits that precision."""

    def cast_split(split: str) -> DataFrame:
        table = read_table(spark, data_dir, f"shelf_{split}")
        float_type = choose_float_type(table)
        year = col(YEAR).cast("double")
        return cast_integers_to_floats(table, float_type).select(
            ROW_ID, lit(float_type).alias("float_type"), year
        )

    splits = ["train", "test"]
    return union_splits(dict(zip(splits, map_jobs(spark, cast_split, splits))))
