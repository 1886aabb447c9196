"""Queries that profile the raw tables before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import dependence, precision, profiling
from shelfcast.operators.profiling import mark_missing, union_splits
from shelfcast.plans import retail
from shelfcast.sources.tables import read_table


def _read_raw_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        split: read_table(spark, data_dir, f"shelf_{split}")
        for split in ("train", "test")
    }


def _read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.RECIPE.mark_missing(read_table(spark, data_dir, "shelf_train"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of both raw tables."""
    split_dfs = _read_raw_splits(spark, data_dir)
    return union_splits(
        {
            split: profiling.count_nulls(retail.RECIPE.mark_missing(raw_df))
            for split, raw_df in split_dfs.items()
        }
    )


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality in train, test and both combined, to size downstream jobs."""
    split_dfs = {
        split: mark_missing(raw_df)
        for split, raw_df in _read_raw_splits(spark, data_dir).items()
    }
    return profiling.estimate_cardinalities(split_dfs, combined="both")


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlets with conflicting sizes and items with conflicting weights."""
    return profiling.key_conflicts(_read_train(spark, data_dir), retail.ENTITY_KEYS)


def deterministic_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the predictor values that map to exactly one size, weight or visibility."""
    return profiling.find_unanimous_mappings(
        _read_train(spark, data_dir), retail.PREDICTORS
    )


def mixed_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each predictor's groups with conflicting values and the nulls it therefore cannot impute."""
    return profiling.mixed_groups(_read_train(spark, data_dir), retail.PREDICTORS)


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate item type and weight in long format, with row and column totals."""
    crosstab_df = dependence.crosstab(
        _read_train(spark, data_dir), retail.ITEM_TYPE, retail.WEIGHT
    )
    return crosstab_df.withColumnsRenamed(
        {"row_total": "type_total", "column_total": "weight_total"}
    )


def crosstab_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of outlet sizes within each outlet type, location type and year."""
    return dependence.row_shares(
        _read_train(spark, data_dir),
        retail.OUTLET_SIZE,
        retail.PREDICTORS[retail.OUTLET_SIZE],
    )


def weight_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of observed weights within each fat content label, item type and price."""
    predictors = retail.PREDICTORS[retail.WEIGHT]
    return dependence.row_shares(
        _read_train(spark, data_dir), retail.WEIGHT, predictors, empty_cells=False
    )


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between outlet size and location type, stratified by outlet type."""
    return dependence.stratified_chi_square(
        _read_train(spark, data_dir),
        retail.OUTLET_TYPE,
        retail.LOCATION_TYPE,
        retail.OUTLET_SIZE,
    )


def dependency_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests between each column with missing values and its candidate predictors."""
    return dependence.screen_dependencies(
        _read_train(spark, data_dir), retail.CANDIDATE_PREDICTORS
    )


def float32_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision lost by casting each double column of both raw tables to float32."""
    return union_splits(
        {
            split: precision.float32_precision_losses(raw_df)
            for split, raw_df in _read_raw_splits(spark, data_dir).items()
        }
    )


def decimal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of decimal places for each double column of the training table."""
    return precision.decimal_histogram(read_table(spark, data_dir, "shelf_train"))
