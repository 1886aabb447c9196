"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, zeroifnull

from shelfcast.operators.lookups import Lookup


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unpack_document(df: DataFrame) -> DataFrame:
    """Flatten the ``document`` struct and append the other columns, which replace fields of the same name.

    Operators nest the caller's columns in this struct to avoid name collisions with intermediate columns.
    """
    extra_cols = [name for name in df.columns if name != "document"]
    fields = [
        name
        for name in df.schema["document"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[col("document").getField(name).alias(name) for name in fields], *extra_cols
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and add a broadcast hint only if its measured size is small."""
    lookup = Lookup.store(df, [])
    return broadcast(lookup.table) if lookup.is_small else lookup.table


def sum_by_band(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Sum ``value_cols`` per group and ``band``."""
    return df.groupBy(*group_cols, "band").agg(
        *[F.sum(value_col).alias(value_col) for value_col in value_cols]
    )


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``<value>_before`` for each value column: its sum over the preceding rows in the same group.

    The ``band`` column must be non-decreasing along ``order_cols``. Each band is summed independently and
    offset by the totals of the preceding bands, so a large group is spread over as many tasks as it has bands.
    ``totals`` may supply a materialized ``sum_by_band`` result for ``df``; any extra columns in it are added too.
    """
    frame = (Window.unboundedPreceding, -1)
    preceding_bands = (
        Window.partitionBy(*group_cols).orderBy("band").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "band").orderBy(*order_cols).rowsBetween(*frame)
    )
    totals = sum_by_band(df, group_cols, value_cols) if totals is None else totals
    output_cols = {f"{value_col}_before": value_col for value_col in value_cols}
    offsets = {
        name: zeroifnull(F.sum(value_col).over(preceding_bands))
        for name, value_col in output_cols.items()
    }
    return df.join(
        totals.withColumns(offsets).drop(*value_cols), [*group_cols, "band"]
    ).withColumns(
        {
            name: col(name) + zeroifnull(F.sum(value_col).over(preceding_rows))
            for name, value_col in output_cols.items()
        }
    )
