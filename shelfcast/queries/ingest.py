"""Queries that ingest raw CSV lines and export tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import retail
from shelfcast.plans.cleaning import scan_csv_lines
from shelfcast.sources.csv_lines import CsvFiles
from shelfcast.sources.csv_tables import publish_numeric_csv, read_published_csv
from shelfcast.sources.scratch import new_output_location
from shelfcast.sources.tables import read_table
from shelfcast.sources.versions import Versions


def _read_raw_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles(read_table(spark, data_dir, "csv_lines"), retail.CSV_LAYOUT)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw train and test files into typed rows, and write rejected lines alongside them."""
    with Versions(
        spark, new_output_location(spark, "csv_scan")
    ).publish() as version_dir:
        return scan_csv_lines(
            read_table(spark, data_dir, "csv_lines"), retail.CSV_LAYOUT, version_dir
        )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected line with its rejection reason, so it can be reported upstream."""
    return _read_raw_files(spark, data_dir).rejects()


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's missing columns and its counts of empty, malformed, long, short and full lines."""
    return _read_raw_files(spark, data_dir).audit()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each raw file from all of its values."""
    return _read_raw_files(spark, data_dir).infer_types()


def clean_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the numeric training table as CSV twice, replacing the first version, and read it back."""
    train_df = read_table(spark, data_dir, "model_train")
    output_path = new_output_location(spark, "clean_table_sink")
    publish_numeric_csv(train_df, output_path)
    publish_numeric_csv(train_df, output_path)
    return read_published_csv(spark, output_path)
