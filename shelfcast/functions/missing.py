"""Missing-value handling. Spark treats NaN as a regular value, so it is converted to null on ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, isnan, lit, when

from shelfcast.functions.sql_text import quote_identifier


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(number), number)


def zero_to_null(number: Column) -> Column:
    """Cast to double and replace NaN, 0.0 and -0.0 with null."""
    number = number.cast("double")
    return when(~isnan(number) & (number != 0), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and +/-infinity with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def is_finite_sql(column_name: str) -> str:
    """Return a SQL predicate that is true when the column is finite, and false or null otherwise."""
    return f"abs(double({quote_identifier(column_name)})) < double('inf')"


def all_finite(column_names: Sequence[str]) -> Column:
    """Return whether all the given columns are finite. The result is never null."""
    predicates = ", ".join(f"({is_finite_sql(name)}) IS TRUE" for name in column_names)
    return expr(f"least(true, {predicates})")


def non_finite_columns(column_names: Sequence[str]) -> Column:
    """Return an array of the names of the columns that are null, NaN or infinite in each row."""
    non_finite_names = [when(~all_finite([name]), lit(name)) for name in column_names]
    return array_compact(array(*non_finite_names))
