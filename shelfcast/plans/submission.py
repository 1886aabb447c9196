"""End-to-end cleaning and training pipelines, from raw tables to predictions keyed by the original identifiers."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, isnull, xxhash64

from shelfcast.concurrency import map_jobs, run_jobs
from shelfcast.models.catalog import get_family
from shelfcast.operators.splitting import VALIDATION_SHARE
from shelfcast.plans import retail
from shelfcast.plans.cleaning import (
    CleanedSplit,
    load_cleaned_splits,
    scan_csv_lines,
    select_split,
    write_cleaned_splits,
)
from shelfcast.plans.recipe import CleaningRecipe
from shelfcast.plans.training import (
    TrainingRun,
    load_predictor,
    score_table,
    train_and_predict,
    predict_and_write,
)
from shelfcast.sources.csv_lines import TEST, TRAIN, CsvLayout, read_lines
from shelfcast.sources.files import exists, read_json, write_json
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.tables import ROW_ID
from shelfcast.sources.versions import Versions


def _fingerprint(table: DataFrame) -> list:
    """Return the schema, row count and an order-independent checksum of the table, using a single scan."""
    row_hash = xxhash64(*table.columns, *(isnull(name) for name in table.columns))
    return [
        table.schema.simpleString(),
        *table.agg(count("*"), bit_xor(row_hash)).first(),
    ]


def _clean_if_changed(
    raw: Mapping[str, DataFrame], location: str, recipe: CleaningRecipe, target: str
) -> Mapping[str, CleanedSplit]:
    """Clean both splits, or reuse the latest published version if the data, recipe and target are unchanged."""
    spark = raw[TRAIN].sparkSession
    versions = Versions(spark, location)
    get_cache_key = cache(
        lambda: [repr(recipe), target, *map_jobs(spark, _fingerprint, raw.values())]
    )
    previous_key_path = (
        f"{versions.latest()}/inputs.json" if versions.published() else None
    )
    if (
        previous_key_path
        and exists(spark, previous_key_path)
        and read_json(spark, previous_key_path) == get_cache_key()
    ):
        return load_cleaned_splits(spark, location)
    with versions.publish() as folder:
        return run_jobs(
            spark,
            lambda: write_cleaned_splits(
                raw[TRAIN], raw[TEST], folder, recipe, target, share_codes=True
            ),
            lambda: write_json(spark, f"{folder}/inputs.json", get_cache_key()),
        )[0]


def submit_tables(
    train: DataFrame,
    test: DataFrame,
    location: str,
    model: str = "ridge",
    validation_share: float = VALIDATION_SHARE,
    *,
    recipe: CleaningRecipe = retail.RECIPE,
    target: str = retail.SALES,
    **training_options,
) -> TrainingRun:
    """Write cleaned tables to ``<location>/cleaned``, then train on them and publish to ``<location>/<model>``.

    Each split is imputed from its own statistics, but both are encoded with the train dictionary.
    Rerunning after an interruption, or with a different model, reuses the cleaned tables.
    Additional options are passed to ``train_and_predict``.
    """
    get_family(model)
    raw = {TRAIN: train, TEST: test}
    cleaned = _clean_if_changed(raw, f"{location}/cleaned", recipe, target)
    with scratch_scope(train.sparkSession):
        # Training scans these tables about ten times, so materialize them to parse the text only once.
        tables = map_jobs(
            train.sparkSession, lambda split: materialize(cleaned[split].table()), raw
        )
        return train_and_predict(
            *tables,
            location,
            model,
            validation_share,
            originals=raw,
            **training_options,
        )


def submit_parquet(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    location: str,
    model: str = "ridge",
    validation_share: float = VALIDATION_SHARE,
    **options,
) -> TrainingRun:
    """Run ``submit_tables`` on train and test tables read from Parquet."""
    train = spark.read.parquet(train_path)
    test = spark.read.parquet(test_path)
    return submit_tables(train, test, location, model, validation_share, **options)


def submit_csv_folder(
    spark: SparkSession,
    source: str,
    location: str,
    model: str = "ridge",
    validation_share: float = VALIDATION_SHARE,
    *,
    layout: CsvLayout = retail.CSV_LAYOUT,
    **options,
) -> TrainingRun:
    """Run ``submit_tables`` on a folder of CSV files, writing parsed and rejected rows to ``<location>/scanned``."""
    get_family(model)
    with Versions(spark, f"{location}/scanned").publish() as folder:
        parsed_df = scan_csv_lines(read_lines(spark, source), layout, folder)
    train = select_split(parsed_df, TRAIN)
    test = select_split(parsed_df, TEST)
    return submit_tables(
        train, test, location, model, validation_share, target=layout.target, **options
    )


def train_from_raw_table(
    train: DataFrame,
    location: str,
    model: str = "ridge",
    *,
    recipe: CleaningRecipe = retail.RECIPE,
    target: str = retail.SALES,
    **training_options,
) -> TrainingRun:
    """Fit and save the imputer, dictionary and tuned model as ``submit_tables`` does, without writing predictions."""
    get_family(model)
    with Versions(train.sparkSession, f"{location}/cleaned").publish() as folder:
        cleaned = write_cleaned_splits(
            train, None, folder, recipe, target, share_codes=False
        )
    with scratch_scope(train.sparkSession):
        return train_and_predict(
            materialize(cleaned[TRAIN].table()),
            None,
            location,
            model,
            **training_options,
        )


def _apply_train_preprocessing(
    raw: DataFrame, run_location: str, recipe: CleaningRecipe
) -> DataFrame:
    """Clean and encode raw rows using the imputer and dictionary fitted on a saved run's train split."""
    train_split = load_cleaned_splits(raw.sparkSession, f"{run_location}/cleaned")[
        TRAIN
    ]
    return train_split.dictionary().encode(recipe.repair(raw, train_split.imputer()))


def score_raw_table(
    raw: DataFrame,
    run_location: str,
    model: str,
    location: str,
    recipe: CleaningRecipe = retail.RECIPE,
) -> DataFrame:
    """Score new raw rows using the train imputer, dictionary and model of a saved run.

    Nothing is fitted on these rows, so a row's prediction does not depend on the batch it arrives in.
    """
    return score_table(
        _apply_train_preprocessing(raw, run_location, recipe),
        run_location,
        model,
        location,
        original=raw,
    )


def score_csv_lines(
    lines: DataFrame,
    run_location: str,
    model: str,
    location: str,
    recipe: CleaningRecipe = retail.RECIPE,
    layout: CsvLayout = retail.CSV_LAYOUT,
) -> DataFrame:
    """Score raw CSV lines using a saved run, ignoring lines from train files.

    The published version contains ``predictions`` as CSV and ``rejects``. The returned DataFrame
    also includes the source line ID and file name of each prediction.
    """
    predictor = load_predictor(lines.sparkSession, run_location, model)
    with Versions(lines.sparkSession, location).publish() as folder:
        parsed_df = scan_csv_lines(
            lines.filter(~col("file_name").startswith(TRAIN)), layout, folder
        )
        raw = select_split(parsed_df, TEST).drop(layout.target)
        scored = predict_and_write(
            predictor,
            _apply_train_preprocessing(raw, run_location, recipe),
            f"{folder}/predictions",
            raw,
        )
    return parsed_df.select("line_id", "file_name").join(
        scored.withColumnRenamed(ROW_ID, "line_id"), "line_id"
    )


def score_csv_folder(
    spark: SparkSession, source: str, run_location: str, model: str, location: str
) -> DataFrame:
    """Run ``score_csv_lines`` on a CSV file or a folder of CSV files."""
    return score_csv_lines(read_lines(spark, source), run_location, model, location)
