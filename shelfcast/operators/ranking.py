"""Exact ranks and order statistics within groups of any size."""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.operators.lookups import Lookup
from shelfcast.operators.skew import KEY_HASH, find_hot_key_hashes
from shelfcast.sources.scratch import materialize

BUCKETS_PER_EXPONENT = 64
# Exceeds the magnitude of the base-2 exponent of any finite, non-zero double.
NUM_EXPONENTS = 2 * sys.float_info.max_exp

# Decides whether to keep a run of sorted values, given (preceding row count, run row count, group row count).
QuantilePredicate = Callable[[Column, Column, Column], Column]


def with_running_totals(
    table: DataFrame, by: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the group's weight.

    A window over ``by`` would sort an entire group in one task. Instead, the table is range
    partitioned and each partition is summed independently. Only a partition's first and last
    groups can span other partitions, so there are at most two offset rows per partition and they can
    be broadcast. Null keys form their own group; ``order`` must be unique within a group.
    """
    local_window = Window.partitionBy("_range", *by).orderBy(*order)
    running_sum = F.sum("_weight").over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_total = F.sum("_weight").over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Range boundaries come from a random sample, so materialize the result to keep them stable across reads.
    partitioned_df = materialize(
        table.withColumn("_weight", weight.cast("bigint"))
        .repartitionByRange(*by, *order)
        .withColumn("_range", spark_partition_id())
        .select(
            *table.columns,
            "_range",
            (running_sum - col("_weight")).alias("_before"),
            local_total.alias("_whole"),
        )
    )
    join_key = struct("_range", *by)
    summary = struct(*by, "_whole")
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned_df.filter(col("_before") == 0)
        .groupBy("_range")
        .agg(array_distinct(array(F.min(summary), F.max(summary))).alias("_ends"))
        .select("_range", inline("_ends"))
        .select(
            join_key.alias("_piece_key"),
            (
                F.sum("_whole").over(group_window.orderBy("_range")) - col("_whole")
            ).alias("_offset"),
            F.sum("_whole").over(group_window).alias("_group_total"),
        )
    )
    return partitioned_df.join(
        broadcast(offsets), join_key == col("_piece_key"), "left"
    ).select(
        *table.columns,
        (coalesce("_offset", lit(0)) + col("_before")).alias("before"),
        coalesce("_group_total", "_whole").alias("total"),
    )


def with_row_numbers(table: DataFrame, by: str, order: Sequence[str]) -> DataFrame:
    """Add ``before``, the 0-based row number within each group, and ``total``, the group's row count.

    Equivalent to ``with_running_totals`` with a weight of 1, but requires a low-cardinality, non-null group key.
    Rows are numbered as the sorted range partitions are written, which saves the window's shuffle.
    """
    sorted_df = table.repartitionByRange(by, *order).sortWithinPartitions(by, *order)
    id_columns = {
        "_range": spark_partition_id(),
        "_number": monotonically_increasing_id(),
    }
    numbered_df = materialize(sorted_df.withColumns(id_columns))
    partition_stats = numbered_df.groupBy("_range", by).agg(
        count("*").alias("_rows"), F.min("_number").alias("_first")
    )
    group_window = Window.partitionBy(by)
    offset = (
        F.sum("_rows").over(group_window.orderBy("_range"))
        - col("_rows")
        - col("_first")
    )
    offsets = partition_stats.select(
        "_range",
        by,
        offset.alias("_shift"),
        F.sum("_rows").over(group_window).alias("total"),
    )
    before = (col("_number") + col("_shift")).alias("before")
    return numbered_df.join(broadcast(offsets), ["_range", by]).select(
        *table.columns, before, "total"
    )


def split_skewed_groups(
    table: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split the table into non-skewed rows and hot-key rows; the latter is None if there are no hot keys.

    Both get a ``_key_hash`` column. Using it as the leading sort key avoids most string comparisons.
    """
    hashed_df = table.withColumn(KEY_HASH, xxhash64(*by))
    hot_keys = Lookup.store(
        find_hot_key_hashes(table, xxhash64(*by)).withColumnRenamed("count", "_hits"),
        [KEY_HASH],
    )
    if not hot_keys.size.rows:
        return hashed_df, None
    flagged_df = hot_keys.attach(hashed_df)
    return flagged_df.filter(isnull("_hits")).drop("_hits"), flagged_df.filter(
        isnotnull("_hits")
    ).drop("_hits")


def ends_a_bin(bins: int, before: Column, rows: Column, total: Column) -> Column:
    """Return whether this run of rows reaches or crosses the end of one of ``bins`` equal-frequency bins."""
    return call_function("div", bins * (before + rows), total) > call_function(
        "div", bins * before, total
    )


def _log_bucket(value: Column) -> Column:
    """Map a value to an order-preserving logarithmic bucket ID. All doubles fit in under 300,000 buckets."""
    magnitude = floor(
        (least(log2(F.abs(value)), lit(NUM_EXPONENTS)) + NUM_EXPONENTS)
        * BUCKETS_PER_EXPONENT
    )
    return when(value == 0, 0).otherwise(magnitude * signum(value)).cast("int")


def values_at_quantiles(
    table: DataFrame,
    by: Sequence[str],
    value: str,
    contains_quantile: QuantilePredicate,
) -> DataFrame:
    """Return each group's distinct values at the requested quantiles, with the group's ``total`` row count.

    A fine-grained histogram locates the buckets that contain a quantile. Only values in those buckets
    are counted individually and ranked, so the shuffle stays small regardless of group size.
    """
    row_count = col("count")
    group_window = Window.partitionBy(*by)
    bucketed_df = table.withColumn("_slice", _log_bucket(col(value)))
    bucket_hash = xxhash64(*by, "_slice").alias("_slice_hash")
    is_candidate = contains_quantile(
        F.sum(row_count).over(group_window.orderBy("_slice")) - row_count,
        row_count,
        F.sum(row_count).over(group_window),
    )
    candidates = (
        bucketed_df.groupBy(*by, "_slice")
        .count()
        .select(bucket_hash, is_candidate.alias("_wanted"))
        .filter("_wanted")
    )
    flagged_df = Lookup.store(candidates.distinct(), ["_slice_hash"]).attach(
        bucketed_df.select("*", bucket_hash)
    )
    counts = flagged_df.groupBy(
        *by, "_slice", when(col("_wanted"), col(value)).alias(value)
    ).count()
    ranked_df = with_running_totals(counts, by, ["_slice", value], row_count)
    return ranked_df.filter(
        contains_quantile(col("before"), row_count, col("total"))
    ).select(*by, value, "total")
