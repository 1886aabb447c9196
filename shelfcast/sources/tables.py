"""Helpers to read Parquet tables by name, build small DataFrames from Python values, and validate columns."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

# Every table has a unique row ID, which represents the row order of the source file.
ROW_ID = "row_id"
# Cap the micro-batch size so that a stream interrupted during a backlog loses a bounded amount of work.
MAX_BATCH_BYTES = 2**40


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def stream_table(
    spark: SparkSession, directory: str, name: str, schema: str
) -> DataFrame:
    """Read ``<directory>/<name>.parquet`` as a stream with an explicit schema."""
    # The file source requires a directory unless the path is a glob, so pass the name as a glob pattern.
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(f"{directory}/{{{name}.parquet}}")


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for work that is expensive per row.

    Spark splits input by size, so a small file is read in a single task. A DataFrame that already has
    more partitions than cores is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results as a local relation, so reading it launches no tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "The table"
) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{description} lacks the column(s) {', '.join(missing_columns)}"
        )


def get_data_columns(
    df: DataFrame, data_types: type | tuple[type, ...] = DataType
) -> list[str]:
    """Return all column names except the row ID, optionally filtered by Spark data type."""
    return [
        field.name
        for field in df.schema
        if field.name != ROW_ID and isinstance(field.dataType, data_types)
    ]
