"""Streaming jobs that consume the change feed of new and corrected shelf rows.

Each message carries a full row. Messages may be duplicated, out of order or weeks late; none of
this affects the final outputs, and neither do micro-batch boundaries. Every job takes a stream
and a location, and resumes from its checkpoint at that location after a restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfcast.concurrency import run_jobs
from shelfcast.operators.imputation import Imputer
from shelfcast.operators.profiling import mark_missing
from shelfcast.plans.retail import (
    COLUMN_TYPES,
    DATA_SCHEMA,
    FEED_RECIPE,
    ITEM,
    OUTLET,
    OUTLET_SIZE,
    VISIBILITY,
    WEIGHT,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import ROW_ID, create_local_table
from shelfcast.sources.versions import Versions
from shelfcast.streaming.keyed_table import REMOVED, KeyedTable
from shelfcast.streaming.runs import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    deduplicate_stream,
    start_foreach_batch,
    publish_once,
    read_appended,
    with_staging,
)

MESSAGE_ID = "message_id"
RECORDED_AT = "recorded_at"
DATA_COLUMNS = list(COLUMN_TYPES)


def _empty_like(df: DataFrame) -> DataFrame:
    return create_local_table(
        df.sparkSession, [], ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    )


def _get_latest_records(feed_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest message for each row ID. Null timestamps sort first; the highest message ID breaks ties.

    Messages with a null row ID are grouped by message ID so that they can be stored separately.
    """
    latest = max_by(struct(MESSAGE_ID, *columns), struct(RECORDED_AT, MESSAGE_ID))
    orphan_key = when(col(ROW_ID).isNull(), col(MESSAGE_ID)).alias("orphan")
    return (
        mark_missing(feed_df)
        .groupBy(ROW_ID, orphan_key)
        .agg(latest.alias("winner"))
        .select(ROW_ID, "winner.*")
    )


class FeedCleaner:
    """Deduplicates messages, cleans them with an imputer fitted on the training table, and appends them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.fills = Versions(spark, f"{location}/fills")
        self.rows = Versions(spark, f"{location}/rows")

    def start(
        self,
        feed_df: DataFrame,
        train_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the query. The imputer is fitted only on the first run, so imputation is stable across restarts."""
        publish_once(
            self.fills, 0, lambda version_dir: FEED_RECIPE.fit(train_df, version_dir)
        )
        imputer = Imputer.load(self.spark, self.fills.latest())

        def append_batch(batch_df: DataFrame, version: int) -> None:
            publish_once(
                self.rows,
                version,
                FEED_RECIPE.repair(batch_df, imputer, MESSAGE_ID).write.parquet,
            )

        messages_df = deduplicate_stream(
            feed_df.select(MESSAGE_ID, ROW_ID, *DATA_COLUMNS), MESSAGE_ID
        )
        return start_foreach_batch(
            messages_df, with_staging(self.spark, append_batch), self.location, trigger
        )

    def read(self) -> DataFrame:
        """Return all messages cleaned so far."""
        return read_appended(
            self.rows, f"{MESSAGE_ID} bigint, {ROW_ID} bigint, {DATA_SCHEMA}"
        )


class CurrentRowsUpserter:
    """Upserts the latest message per row into a copy of the training table. Any message overrides the original row."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.rows = KeyedTable(spark, f"{location}/rows", [ROW_ID])
        self.orphans = KeyedTable(spark, f"{location}/without_row_id", [MESSAGE_ID])

    def start(
        self,
        feed_df: DataFrame,
        train_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the query. The state store holds each row's latest message, so merges need not read the table."""
        latest_df = _get_latest_records(feed_df, DATA_COLUMNS)
        seed_df = mark_missing(train_df).select(
            ROW_ID, lit(None).cast("bigint").alias(MESSAGE_ID), *DATA_COLUMNS
        )
        run_jobs(
            self.spark,
            lambda: self.rows.create(seed_df),
            lambda: self.orphans.create(_empty_like(latest_df)),
        )

        def merge_batch(batch_df: DataFrame, version: int) -> None:
            self.rows.merge(batch_df.filter(col(ROW_ID).isNotNull()), version)
            self.orphans.merge(batch_df.filter(col(ROW_ID).isNull()), version)

        return start_foreach_batch(
            latest_df,
            with_staging(self.spark, merge_batch),
            self.location,
            trigger,
            mode="update",
        )

    def read(self) -> DataFrame:
        """Return the current table. ``message_id`` is null for rows that have never been updated."""
        return self.rows.read()


class DailyMissingCounter:
    """Counts messages with a missing size, weight or visibility, per recorded day and outlet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.counts = KeyedTable(spark, f"{location}/counts", ["recorded_day", OUTLET])

    def start(
        self, feed_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the query. There is no watermark, so late messages still count toward their recorded day."""
        metric_columns = {
            "missing_size": OUTLET_SIZE,
            "missing_weight": WEIGHT,
            "missing_visibility": VISIBILITY,
        }
        flags_df = mark_missing(
            feed_df.filter(col(RECORDED_AT).isNotNull()), [VISIBILITY]
        ).select(
            MESSAGE_ID,
            col(RECORDED_AT).cast("date").alias("recorded_day"),
            OUTLET,
            *(isnull(column).alias(name) for name, column in metric_columns.items()),
        )
        counts_df = (
            deduplicate_stream(flags_df, MESSAGE_ID)
            .groupBy(*self.counts.key)
            .agg(
                count("*").alias("messages"),
                *(count_if(name).alias(name) for name in metric_columns),
            )
        )
        self.counts.create(_empty_like(counts_df))
        return start_foreach_batch(
            counts_df,
            with_staging(self.spark, self.counts.merge),
            self.location,
            trigger,
            mode="update",
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.counts.read()


def _count_item_weights(weights_df: DataFrame) -> DataFrame:
    """Sum ``rows`` per item and weight, ignoring records where either is missing."""
    return (
        weights_df.dropna(subset=[ITEM, WEIGHT])
        .groupBy(ITEM, WEIGHT)
        .agg(F.sum("rows").alias("rows"))
    )


def _most_frequent_weights(counts_df: DataFrame) -> DataFrame:
    """Return each item's most frequent weight, considering only weights with a positive row count."""
    sort_key = when(col("rows") > 0, struct(-col("rows"), WEIGHT))
    return counts_df.groupBy(ITEM).agg(
        F.min(sort_key)[WEIGHT].alias(WEIGHT),
        F.sum("rows").alias("known_rows"),
        count(sort_key).alias("distinct_weights"),
    )


class WeightLookupUpdater:
    """Incrementally maintains the item-to-weight lookup as corrections replace earlier weights.

    Alongside the lookup, it stores each row's current item and weight, and a row count per item
    and weight. Each batch retracts the previous values of its rows from the counts and adds the
    new ones. Only items whose counts changed are recomputed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.rows = KeyedTable(spark, f"{location}/rows", [ROW_ID])
        self.tallies = KeyedTable(spark, f"{location}/tallies", [ITEM, WEIGHT])
        self.lookup = KeyedTable(spark, f"{location}/lookup", [ITEM])

    def start(
        self,
        feed_df: DataFrame,
        train_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Initialize the tables from the training weights, then start applying updates from the feed."""
        self.rows.create(mark_missing(train_df).select(ROW_ID, ITEM, WEIGHT))
        self.tallies.create(
            _count_item_weights(self.rows.read(before=1).withColumn("rows", lit(1)))
        )
        self.lookup.create(_most_frequent_weights(self.tallies.read(before=1)))
        latest_df = _get_latest_records(
            feed_df.filter(col(ROW_ID).isNotNull()), [ITEM, WEIGHT]
        ).drop(MESSAGE_ID)
        return start_foreach_batch(
            latest_df,
            with_staging(self.spark, self._apply),
            self.location,
            trigger,
            mode="update",
        )

    def _apply(self, new_df: DataFrame, version: int) -> None:
        # Read the tables as of the previous version so that a replayed batch computes the same changes.
        old_df = self.rows.read(before=version, matching=new_df.select(ROW_ID))
        deltas_df = _count_item_weights(
            new_df.withColumn("rows", lit(1)).unionByName(
                old_df.withColumn("rows", lit(-1))
            )
        )
        deltas_df = materialize(deltas_df.filter(col("rows") != 0))
        previous_counts_df = self.tallies.read(
            before=version, matching=deltas_df.select(ITEM).distinct()
        )
        counts_df = materialize(
            _count_item_weights(previous_counts_df.unionByName(deltas_df))
        )
        run_jobs(
            self.spark,
            lambda: self.rows.merge(new_df, version),
            lambda: self.tallies.merge(
                counts_df.withColumn(REMOVED, col("rows") == 0), version
            ),
            lambda: self.lookup.merge(
                _most_frequent_weights(counts_df).withColumn(
                    REMOVED, col("known_rows") == 0
                ),
                version,
            ),
        )

    def read(self) -> DataFrame:
        """Return the current lookup table."""
        return self.lookup.read()
