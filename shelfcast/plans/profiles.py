"""Profiling job: produce data quality reports for choosing or validating a cleaning recipe."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from shelfcast.concurrency import map_jobs
from shelfcast.operators import precision, profiling
from shelfcast.operators.dependence import screen_dependencies
from shelfcast.plans import retail
from shelfcast.plans.cleaning import select_split
from shelfcast.plans.recipe import CleaningRecipe
from shelfcast.sources.csv_lines import TEST, TRAIN, CsvFiles, CsvLayout, read_lines
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.versions import Versions


def profile_csv_folder(
    spark: SparkSession,
    source: str,
    location: str,
    recipe: CleaningRecipe = retail.RECIPE,
    layout: CsvLayout = retail.CSV_LAYOUT,
    predictors: Mapping[str, Sequence[str]] = retail.CANDIDATE_PREDICTORS,
) -> dict[str, str]:
    """Publish one Parquet table per report and return their paths by report name.

    File audits, null counts and cardinalities cover both splits. Statistics that could influence
    a recipe are computed on the train split only.
    """
    with Versions(spark, location).publish() as folder, scratch_scope(spark):
        files = CsvFiles(read_lines(spark, source), layout)
        parsed_df = materialize(files.rows())
        train_df = recipe.mark_missing(select_split(parsed_df, TRAIN))
        splits = {
            TRAIN: train_df,
            TEST: recipe.mark_missing(
                select_split(parsed_df, TEST).drop(layout.target)
            ),
        }
        null_counts = {
            split: profiling.count_nulls(table) for split, table in splits.items()
        }
        report_builders = {
            "files": files.audit,
            "column_types": files.infer_types,
            "gaps": lambda: profiling.union_splits(null_counts),
            "cardinalities": lambda: profiling.estimate_cardinalities(
                splits, combined="both"
            ),
            "mixed_groups": lambda: profiling.mixed_groups(train_df, predictors),
            "dependencies": lambda: screen_dependencies(train_df, predictors),
            "decimals": lambda: precision.decimal_histogram(train_df),
        }
        map_jobs(
            spark,
            lambda name: report_builders[name]().write.parquet(f"{folder}/{name}"),
            report_builders,
        )
    return {name: f"{folder}/{name}" for name in report_builders}
