"""CSV I/O for numeric tables: lossless round trips, and plain CSV files produced by other tools."""

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from shelfcast.functions.csv_fields import token_to_null
from shelfcast.functions.missing import nan_to_null
from shelfcast.functions.numbers import parse_decimal
from shelfcast.functions.sql_text import quote_identifier
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import ROW_ID, get_data_columns, require_columns
from shelfcast.sources.versions import Versions

# Use RFC 4180 quoting. Trimming is disabled because whitespace is significant in identifiers.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
COLUMNS_FILE = "_columns.json"
# Spark's default name for an unnamed first column, and the feature name it is renamed to.
UNNAMED, ROW_INDEX = "_c0", "row_index"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Null and NaN are written as empty fields."""
    float_columns = get_data_columns(df, (FloatType, DoubleType))
    output_df = df.withColumns(
        {name: nan_to_null(col(name).cast("double")) for name in float_columns}
    )
    output_df.write.options(**CSV_OPTIONS).csv(path)


def write_numeric_csv(df: DataFrame, path: str) -> None:
    """Write an all-numeric DataFrame with the row ID first, plus a sidecar file listing its data columns."""
    require_columns(df, [ROW_ID])
    columns = get_data_columns(df)
    write_csv(df.select(ROW_ID, *columns), path)
    write_json(df.sparkSession, f"{path}/{COLUMNS_FILE}", columns)


def read_numeric_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_numeric_csv`` as doubles, failing fast on malformed files."""
    columns = read_json(spark, f"{path}/{COLUMNS_FILE}")
    schema = ", ".join([f"{ROW_ID} bigint", *(f"`{name}` double" for name in columns)])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def read_plain_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a numeric table from a CSV file, or a directory of CSV files with identical headers.

    Columns come from the header alone. Names are lowercased and non-word characters become underscores.
    An unnamed first column is treated as a unique row index: it supplies the row ID and is also kept as
    ``row_index``. Otherwise an existing ``row_id`` column is used, or IDs are generated in read order.
    Empty fields and missing-value tokens become null. Any other non-numeric value raises a ValueError
    listing the affected columns.
    """
    options = {**CSV_OPTIONS, "mode": "FAILFAST"}
    raw_df = spark.read.options(**options).csv(path)
    names = [re.sub(r"\W", "_", name.strip().lower()) for name in raw_df.columns]
    has_index = names[0] == UNNAMED
    # Use the original header names as the schema so that Spark validates every file's header against it.
    schema = ", ".join(
        f"{quote_identifier('' if name == UNNAMED else name)} string"
        for name in raw_df.columns
    )
    raw_df = spark.read.schema(schema).options(**options, enforceSchema=False).csv(path)
    raw_df = raw_df.toDF(*([ROW_INDEX, *names[1:]] if has_index else names))

    columns = get_data_columns(raw_df)
    id_column = ROW_INDEX if has_index else ROW_ID
    row_id = (
        col(id_column).try_cast("bigint")
        if id_column in raw_df.columns
        else monotonically_increasing_id()
    )
    is_invalid = {
        name: token_to_null(col(name)).isNotNull() & _parse_double(name).isNull()
        for name in columns
    }
    is_invalid[id_column] = col(ROW_ID).isNull()
    observation = Observation()
    checks = [bool_or(condition).alias(name) for name, condition in is_invalid.items()]
    observed_df = raw_df.withColumn(ROW_ID, row_id).observe(observation, *checks)
    parsed_df = materialize(
        observed_df.select(
            ROW_ID, *(_parse_double(name).alias(name) for name in columns)
        )
    )
    if invalid_columns := [
        name for name, has_invalid in observation.get.items() if has_invalid
    ]:
        raise ValueError(
            f"{path} has the non-numeric column(s) {', '.join(invalid_columns)}"
        )
    return parsed_df


def _parse_double(name: str) -> Column:
    infinity = when(
        col(name).rlike(r"(?i)\A[+-]?inf(inity)?\z"), col(name).try_cast("double")
    )
    return coalesce(parse_decimal(col(name)), infinity)


def publish_numeric_csv(df: DataFrame, location: str) -> None:
    """Publish the DataFrame as a new version, superseding any previous one at the location."""
    with Versions(df.sparkSession, location).publish() as version_dir:
        write_numeric_csv(df, version_dir)


def read_published_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version published at the location."""
    return read_numeric_csv(spark, Versions(spark, location).latest())
