"""Helpers to start streaming queries and commit each micro-batch's output exactly once.

After a restart, Spark replays a micro-batch with the same batch ID and rows. Every output is published
under a version derived from that ID, so a replay skips committed outputs and rewrites the rest.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.scratch import new_scratch_path, scratch_scope
from shelfcast.sources.versions import Versions

# Process all available data, then stop. Pass {"processingTime": ...} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
Trigger = Mapping[str, object]
BatchHandler = Callable[[DataFrame, int], None]

# Messages can be arbitrarily late, so state is never evicted and must be kept on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings, without overriding values set by the user.

    A query copies the session config when it starts, so the settings are only needed until then.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    location: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, or resume it from the checkpoint under ``location``.

    ``handler`` receives each micro-batch and its version number. Version 0 is reserved for the initial load.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(batch_df, batch_id + 1)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    with _use_rocksdb_state_store(spark):
        return (
            writer.option("checkpointLocation", f"{location}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def with_staging(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so that each micro-batch is first staged in scratch space.

    Use this for the output of stateful operators. Their state only advances as the batch is consumed,
    so it must be read exactly once and in full, even on a replay with nothing left to publish.
    """

    def process_staged_batch(batch_df: DataFrame, version: int) -> None:
        staging_path = new_scratch_path(spark)
        batch_df.write.parquet(staging_path)
        handler(spark.read.schema(batch_df.schema).parquet(staging_path), version)

    return process_staged_batch


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late or how often duplicates arrive.

    Streaming deduplication has no map-side step, so duplicates are first dropped within each Arrow
    batch. This limits skew by cutting the rows shuffled for a hot key by a factor of thousands.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def publish_once(
    store: Versions, version: int, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a new directory and publish it as ``version``, unless that version already exists."""
    if store.find(version) is None:
        with store.publish(version) as version_dir:
            write_fn(version_dir)


def read_appended(store: Versions, schema: str) -> DataFrame:
    """Read the union of all published versions."""
    spark = store.spark
    version_dirs = store.published().values()
    return (
        spark.read.schema(schema).parquet(*version_dirs)
        if version_dirs
        else spark.createDataFrame([], schema)
    )
