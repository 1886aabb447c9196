"""Profile numeric precision and choose the narrowest floating-point type that preserves it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import DoubleType, IntegralType

from shelfcast.functions.numbers import (
    decimal_places,
    fits_float32,
    float32_rounding_error,
)
from shelfcast.sources.tables import get_data_columns

# Maximum absolute rounding error allowed when downcasting to float32.
FLOAT32_TOLERANCE = 1e-5


def float32_precision_losses(df: DataFrame) -> DataFrame:
    """Return the maximum float32 rounding error of each double column."""
    columns = get_data_columns(df, DoubleType)
    max_losses_df = df.agg(
        *(F.max(float32_rounding_error(col(name))).alias(name) for name in columns)
    )
    is_within_tolerance = coalesce(col("max_loss") <= FLOAT32_TOLERANCE, lit(True))
    return max_losses_df.unpivot([], columns, "column_name", "max_loss").withColumn(
        "fits_float", is_within_tolerance
    )


def choose_float_type(df: DataFrame) -> str:
    """Return 'float' if all doubles fit float32 within tolerance and all integers fit exactly, else 'double'.

    The scan stops at the first row that does not fit.
    """
    needs_double = lit(False)
    for name in get_data_columns(df, DoubleType):
        needs_double |= float32_rounding_error(col(name)) > FLOAT32_TOLERANCE
    for name in get_data_columns(df, IntegralType):
        needs_double |= ~fits_float32(col(name))
    return "float" if df.filter(needs_double).isEmpty() else "double"


def cast_integers_to_floats(df: DataFrame, float_type: str) -> DataFrame:
    """Cast the integer data columns to ``float_type``; other columns are unchanged."""
    return df.withColumns(
        {
            name: col(name).cast(float_type)
            for name in get_data_columns(df, IntegralType)
        }
    )


def decimal_histogram(df: DataFrame) -> DataFrame:
    """Count each double column's values by number of decimal places, which is null for non-finite values."""
    unpivoted_df = df.unpivot(
        [], get_data_columns(df, DoubleType), "column_name", "value"
    )
    return unpivoted_df.groupBy(
        "column_name", decimal_places(col("value")).alias("decimals")
    ).agg(count("*").alias("n"))
