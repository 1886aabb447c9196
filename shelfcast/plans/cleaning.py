"""Cleaning job: convert a raw table into an imputed, all-numeric table.

Each cleaned split is written to a folder containing::

    table/        cleaned rows as CSV, with the row ID as the first column
    fills/        fitted modes, mappings and medians
    dictionary/   category codes for the string columns, unless another split's dictionary was used
    conflicts/    identifiers that map to more than one value
    report.json   null counts per stage, imputation counts, mixed groups, category counts and the float type
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.concurrency import map_jobs, run_jobs
from shelfcast.operators import fill_reports
from shelfcast.operators.encoding import Dictionary
from shelfcast.operators.imputation import Imputer, source_column
from shelfcast.operators.precision import choose_float_type, cast_integers_to_floats
from shelfcast.operators.profiling import mixed_groups
from shelfcast.plans import retail
from shelfcast.plans.recipe import CleaningRecipe
from shelfcast.sources.csv_lines import (
    TEST,
    TRAIN,
    CsvFiles,
    CsvLayout,
    accepted_rows,
    read_lines,
    rejected_lines,
)
from shelfcast.sources.csv_tables import read_numeric_csv, write_numeric_csv
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.tables import ROW_ID, require_columns
from shelfcast.sources.versions import Versions


@dataclass(frozen=True)
class CleanedSplit:
    """Reader for the persisted outputs of one cleaned split."""

    spark: SparkSession
    folder: str

    def table(self) -> DataFrame:
        """Read the cleaned rows from the CSV files."""
        return read_numeric_csv(self.spark, f"{self.folder}/table")

    def imputer(self) -> Imputer:
        """Load the imputer fitted on this split."""
        return Imputer.load(self.spark, f"{self.folder}/fills")

    def dictionary(self) -> Dictionary:
        """Load the encoding dictionary fitted on this split."""
        return Dictionary.load(self.spark, f"{self.folder}/dictionary")

    def report(self) -> dict:
        """Read the report on missing values, imputation and encoding."""
        return read_json(self.spark, f"{self.folder}/report.json")


def _records(report: DataFrame) -> list[dict]:
    """Collect a report as dicts. Its size must depend only on the source table's column count."""
    return [row.asDict() for row in report.collect()]


def _remaining_mixed_groups(imputer: Imputer, imputed_df: DataFrame) -> list[dict]:
    """Report the groups that still have conflicting values after each column's unanimous imputation step."""
    predictors, values_after_step, counts = {}, {}, {}
    for column, steps in imputer.columns.items():
        for index, fitted_step in enumerate(steps):
            if fitted_step.step.statistic == "unanimous":
                predictors[column] = [
                    level.keys[0]
                    for level in fitted_step.step.levels
                    if len(level.keys) == 1
                ]
                later_levels = [
                    name
                    for later_step in steps[index + 1 :]
                    for name in later_step.sizes
                ]
                values_after_step[column] = when(
                    ~col(source_column(column)).isin(later_levels), col(column)
                )
                if (step_counts := imputer.counts_after(column, index)) is not None:
                    counts[column] = step_counts
    if not predictors:
        return []
    report = _records(
        mixed_groups(imputed_df.withColumns(values_after_step), predictors, counts)
    )
    return sorted(
        report, key=lambda row: (row["target"], row["predictor"], row["sample_rank"])
    )


class _SplitCleaner:
    """Cleans one split into a folder. Imputing and writing are separate phases so splits can share a dictionary."""

    def __init__(self, table: DataFrame, recipe: CleaningRecipe, folder: str):
        self.spark = table.sparkSession
        self.folder = folder
        self.imputer = recipe.fit(table, f"{folder}/fills")
        # The dictionary, reports and output all read the imputed rows, so materialize them to run the joins once.
        imputed_df = self.imputer.fill_with_sources(recipe.mark_missing(table))
        self.filled, self.tally = fill_reports.FillTally.while_storing(
            self.imputer, imputed_df
        )
        self.repaired = recipe.relabel(self.filled.select(*table.columns))
        self.own_codes: Dictionary | None = None

    def learn_codes(self) -> Dictionary:
        self.own_codes = Dictionary.fit(self.repaired, f"{self.folder}/dictionary")
        return self.own_codes

    def _write_table(self, dictionary: Dictionary | None) -> dict:
        dictionary, float_type = run_jobs(
            self.spark,
            lambda: dictionary or self.learn_codes(),
            lambda: choose_float_type(self.repaired),
        )
        encoded_df = dictionary.encode(
            cast_integers_to_floats(self.repaired, float_type)
        )
        counts = dictionary.categories_before_and_after(
            None if dictionary is self.own_codes else self.repaired
        )
        _, categories = run_jobs(
            self.spark,
            lambda: write_numeric_csv(encoded_df, f"{self.folder}/table"),
            lambda: _records(counts),
        )
        return {
            "float_type": float_type,
            "categories": sorted(categories, key=lambda row: row["column_name"]),
        }

    def _count_fills(self) -> dict:
        reports = {
            "missing_by_stage": self.tally.missing_by_stage(),
            "fills": self.tally.fill_counts(),
        }
        return {name: _records(report) for name, report in reports.items()}

    def _write_conflicts(self) -> dict:
        conflicts = fill_reports.find_conflicting_keys(self.imputer)
        if conflicts is not None:
            conflicts.write.parquet(f"{self.folder}/conflicts")
        return {}

    def write(self, dictionary: Dictionary | None = None) -> CleanedSplit:
        sections = run_jobs(
            self.spark,
            self._count_fills,
            lambda: {
                "mixed_groups": _remaining_mixed_groups(self.imputer, self.filled)
            },
            lambda: self._write_table(dictionary),
            self._write_conflicts,
        )
        report = {
            name: content for section in sections for name, content in section.items()
        }
        write_json(self.spark, f"{self.folder}/report.json", report)
        return CleanedSplit(self.spark, self.folder)


def clean_table(
    table: DataFrame,
    location: str,
    recipe: CleaningRecipe = retail.RECIPE,
    target: str | None = None,
) -> CleanedSplit:
    """Clean a table using its own statistics and publish it at ``location``.

    For labelled data, pass ``target``; that column must exist and is written last.
    """
    if target:
        table = _move_target_last(table, target)
    with Versions(table.sparkSession, location).publish() as folder, scratch_scope(
        table.sparkSession
    ):
        return _SplitCleaner(table, recipe, folder).write()


def _move_target_last(table: DataFrame, target: str) -> DataFrame:
    require_columns(table, [target])
    return table.select(*(name for name in table.columns if name != target), target)


def write_cleaned_splits(
    train_df: DataFrame,
    test_df: DataFrame | None,
    folder: str,
    recipe: CleaningRecipe,
    target: str,
    share_codes: bool,
) -> dict[str, CleanedSplit]:
    """Clean each split using its own statistics and write to ``<folder>/train`` and ``<folder>/test``.

    With ``share_codes``, the test split is encoded with the train dictionary so that a category has
    the same code in both. Otherwise each split fits its own dictionary.
    """
    spark = train_df.sparkSession
    tables = {TRAIN: _move_target_last(train_df, target)} | (
        {} if test_df is None else {TEST: test_df.drop(target)}
    )
    with scratch_scope(spark):
        cleaners = map_jobs(
            spark,
            lambda split: _SplitCleaner(tables[split], recipe, f"{folder}/{split}"),
            tables,
        )
        dictionary = cleaners[0].learn_codes() if share_codes else None
        return dict(
            zip(
                tables,
                map_jobs(spark, lambda cleaner: cleaner.write(dictionary), cleaners),
            )
        )


def load_cleaned_splits(
    spark: SparkSession, location: str
) -> Mapping[str, CleanedSplit]:
    """Return the latest train and test splits published at ``location``."""
    folder = Versions(spark, location).latest()
    return {split: CleanedSplit(spark, f"{folder}/{split}") for split in (TRAIN, TEST)}


def scan_csv_lines(lines: DataFrame, layout: CsvLayout, folder: str) -> DataFrame:
    """Parse CSV lines into ``<folder>/lines`` and return the valid typed rows; rejects go to ``<folder>/rejects``."""
    parsed_df = materialize(CsvFiles(lines, layout).outcomes(), f"{folder}/lines")
    rejected_lines(parsed_df).write.parquet(f"{folder}/rejects")
    return accepted_rows(parsed_df)


def select_split(parsed_df: DataFrame, split: str) -> DataFrame:
    """Filter parsed CSV rows to one split, using the line number as the row ID."""
    split_df = parsed_df.filter(col("split_name") == split)
    return split_df.drop("file_name", "split_name").withColumnRenamed("line_id", ROW_ID)


def clean_csv_lines(
    lines: DataFrame,
    location: str,
    recipe: CleaningRecipe = retail.RECIPE,
    layout: CsvLayout = retail.CSV_LAYOUT,
    share_codes: bool = False,
) -> Mapping[str, CleanedSplit]:
    """Parse a table of CSV lines, clean the train and test splits, and publish both as one version."""
    with Versions(lines.sparkSession, location).publish() as folder:
        parsed_df = scan_csv_lines(lines, layout, folder)
        train_df = select_split(parsed_df, TRAIN)
        test_df = select_split(parsed_df, TEST)
        return write_cleaned_splits(
            train_df, test_df, folder, recipe, layout.target, share_codes
        )


def clean_csv_folder(
    spark: SparkSession, source: str, location: str, **options
) -> Mapping[str, CleanedSplit]:
    """Clean the CSV files in the ``source`` folder. ``options`` are passed to ``clean_csv_lines``."""
    return clean_csv_lines(read_lines(spark, source), location, **options)
