"""Reproducible holdout splits and cross-validation folds.

Rows are ordered by the MD5 digest of a salt, a seed and their row ID, so the result is independent
of partitioning and storage order. Digests are uniformly distributed, so their prefixes form ordered
buckets of roughly equal size and no global sort is needed.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    greatest,
    least,
    left,
    lit,
    md5,
    monotonically_increasing_id,
)

from shelfcast.sources.tables import ROW_ID, create_local_table

SEED = 42
VALIDATION_SHARE = 0.35

DIGEST_DIGITS = 32
# Each pass of the holdout search extends the prefix by this many hex digits, collecting at most 4,096 counts.
SEARCH_DIGITS = 3
# Once at most this many candidate rows remain, a final pass collects their full digests.
LAST_PASS_ROWS = 2**15
# compute_split_counts looks for the holdout boundary within this many standard deviations of its expected position.
CENSUS_DEVIATIONS = 5
# For fold assignment, rows are numbered within digest-prefix buckets of at most roughly this many rows.
BUCKET_ROWS = 1_000_000
BUCKET_DIGITS = 6
# monotonically_increasing_id stores the row's index within its partition in this many low bits.
PLACE_BITS = 33


def shuffle_key(salt: str, seed: int = SEED) -> Column:
    """Return a deterministic pseudo-random sort key for each row. Each ``salt`` gives an independent ordering."""
    return md5(concat(lit(f"{salt}:{seed}:"), col(ROW_ID).cast("string")))


def validation_row_count(rows: int, share: float) -> int:
    """Return ``ceil(share * rows)``, using exact arithmetic to avoid floating-point error."""
    if not 0 < share <= 1:
        raise ValueError(
            f"The validation share must be above 0 and at most 1, not {share}"
        )
    return math.ceil(Fraction(str(share)) * rows)


def _prefix_counts(
    table: DataFrame, key: Column, digits: int, *by: Column
) -> list[tuple]:
    return sorted(table.groupBy(left(key, lit(digits)), *by).count().collect())


def _boundary_prefixes(
    table: DataFrame,
    key: Column,
    share: float,
    digest_rows: Sequence[tuple[str, int]] = (),
) -> Iterator[tuple[str, int]]:
    """Yield successively longer prefixes of the holdout's last digest, each with its matching row count."""
    prefix = ""
    remaining_rows = None
    digits = SEARCH_DIGITS
    while len(prefix) < DIGEST_DIGITS:
        counts = digest_rows or _prefix_counts(
            table.filter(key.startswith(prefix)), key, digits
        )
        remaining_rows = (
            validation_row_count(sum(count for _, count in counts), share)
            if remaining_rows is None
            else remaining_rows
        )
        if not counts:
            break
        for prefix, count in counts:
            if count >= remaining_rows:
                break
            remaining_rows -= count
        yield prefix, count
        if count == remaining_rows:
            break
        digits = DIGEST_DIGITS if count <= LAST_PASS_ROWS else digits + SEARCH_DIGITS


def exact_holdout(
    table: DataFrame,
    share: float = VALIDATION_SHARE,
    seed: int = SEED,
    digest_rows: Sequence[tuple[str, int]] = (),
) -> Column:
    """Return a predicate that selects exactly the first ``share`` of the rows in shuffled order.

    Only the boundary digest is needed. It is found by counting successively longer prefixes,
    which narrows the search 4,096-fold per pass and shuffles only the counts. No scan is needed
    if ``digest_rows`` is supplied from ``compute_split_counts`` for the same share and seed.
    """
    key = shuffle_key("holdout", seed)
    prefixes = [
        prefix for prefix, _ in _boundary_prefixes(table, key, share, digest_rows)
    ]
    if not prefixes:
        return lit(False)
    return left(key, lit(len(prefixes[-1]))) <= prefixes[-1]


def stable_holdout(share: float = VALIDATION_SHARE, seed: int = SEED) -> Column:
    """Return a predicate that selects approximately ``share`` of the rows, each independently of the others."""
    boundary = validation_row_count(16**DIGEST_DIGITS, share) - 1
    return shuffle_key("holdout", seed) <= f"{boundary:0{DIGEST_DIGITS}x}"


def _buckets_for(table: DataFrame, rows: int) -> int:
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return parallelism * (rows // (parallelism * BUCKET_ROWS) + 1)


def _bucket(key: Column, num_buckets: int) -> Column:
    prefix_value = conv(left(key, lit(BUCKET_DIGITS)), 16, 10).cast("bigint")
    return (prefix_value * num_buckets / 16**BUCKET_DIGITS).cast("int")


def with_shuffled_position(
    table: DataFrame, rows: int, seed: int = SEED, bucket_rows: Sequence[int] = ()
) -> DataFrame:
    """Add each row's 0-based ``position`` in the fold order. ``rows`` is only used to size the buckets.

    Each bucket is one partition, so the digest is the leading sort key and full row comparisons are rare.
    Counting the buckets takes an extra pass unless ``bucket_rows`` is supplied from ``compute_split_counts``
    for the same seed.
    """
    spark = table.sparkSession
    key = shuffle_key("fold", seed)
    num_buckets = len(bucket_rows) or _buckets_for(table, rows)
    bucketed_df = table.withColumn("_key", key).withColumn(
        "_bucket", _bucket(col("_key"), num_buckets)
    )
    counts = list(enumerate(bucket_rows)) or sorted(
        bucketed_df.groupBy("_bucket").count().collect()
    )
    offsets = zip(
        (bucket for bucket, _ in counts),
        itertools.accumulate((count for _, count in counts), initial=0),
    )
    return (
        bucketed_df.repartitionById(num_buckets, "_bucket")
        .sortWithinPartitions("_key", ROW_ID)
        .withColumn("_place", monotonically_increasing_id() % 2**PLACE_BITS)
        .join(
            broadcast(create_local_table(spark, offsets, "_bucket int, _start bigint")),
            "_bucket",
        )
        .select(*table.columns, (col("_start") + col("_place")).alias("position"))
    )


def fold_of_position(folds: int) -> Column:
    """Assign rows to folds round-robin by ``position``, so that fold sizes differ by at most one."""
    return (col("position") % folds).cast("int")


@dataclass(frozen=True)
class SplitCounts:
    """Precomputed row counts for assigning a table's holdout, its folds, and the folds within the holdout.

    ``digest_rows`` has per-digest counts only near the holdout boundary. Unavailable counts are left empty.
    """

    bucket_rows: Sequence[int] = ()
    held_bucket_rows: Sequence[int] = ()
    digest_rows: Sequence[tuple[str, int]] = ()


def _estimate_boundary_range(
    table: DataFrame, key: Column, rows: int, share: float
) -> tuple[str, str]:
    """Return a digest range that should contain the holdout boundary and is small enough to collect.

    Digests are uniformly distributed, so the number of rows below a given digest has a standard deviation of
    at most ``sqrt(rows) / 2``. If the resulting range has too many rows, fall back to counting prefixes.
    """
    holdout_size = validation_row_count(rows, share)
    margin = math.ceil(CENSUS_DEVIATIONS * math.sqrt(rows) / 2)
    if 2 * margin <= LAST_PASS_ROWS:
        max_digest = 16**DIGEST_DIGITS - 1
        low = max_digest * max(holdout_size - margin, 0) // rows
        high = max_digest * min(holdout_size + margin, rows) // rows
        return f"{low:0{DIGEST_DIGITS}x}", f"{high:0{DIGEST_DIGITS}x}"
    for prefix, count in _boundary_prefixes(table, key, share):
        if count <= LAST_PASS_ROWS:
            return prefix.ljust(DIGEST_DIGITS, "0"), prefix.ljust(DIGEST_DIGITS, "f")
    return "", ""


def compute_split_counts(
    table: DataFrame, rows: int, share: float = VALIDATION_SHARE, seed: int = SEED
) -> SplitCounts:
    """Compute the counts for ``exact_holdout`` and ``with_shuffled_position`` in one pass over ``rows`` rows.

    If the holdout boundary falls outside the expected range, for example because a row ID is heavily
    duplicated, the holdout counts are omitted and ``exact_holdout`` falls back to its own search.
    """
    if not rows:
        return SplitCounts()
    key = shuffle_key("holdout", seed)
    holdout_size = validation_row_count(rows, share)
    low, high = _estimate_boundary_range(table, key, rows, share)
    num_buckets = _buckets_for(table, rows)
    num_holdout_buckets = _buckets_for(table, holdout_size)
    counts = _prefix_counts(
        table.filter(col(ROW_ID).isNotNull()).withColumn(
            "_key", shuffle_key("fold", seed)
        ),
        least(greatest(key, lit(low)), lit(high)),
        DIGEST_DIGITS,
        _bucket(col("_key"), num_buckets),
        _bucket(col("_key"), num_holdout_buckets),
    )
    bucket_rows = [0] * num_buckets
    holdout_bucket_rows = [0] * num_holdout_buckets
    rows_seen, boundary_digest = 0, low
    for digest, bucket, holdout_bucket, count in counts:
        bucket_rows[bucket] += count
        if rows_seen < holdout_size:
            holdout_bucket_rows[holdout_bucket] += count
            boundary_digest = digest
        rows_seen += count
    if rows_seen != rows:
        # Rows with a null row ID have no digest, so these counts are incomplete.
        return SplitCounts()
    if boundary_digest in (low, high):
        return SplitCounts(bucket_rows)
    return SplitCounts(
        bucket_rows,
        holdout_bucket_rows,
        [(digest, count) for digest, _, _, count in counts],
    )
