"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans import retail
from shelfcast.plans.training import Trainer
from shelfcast.queries import streams_sql
from shelfcast.sources.tables import read_table, create_local_table, stream_table
from shelfcast.streaming import keyed_table
from shelfcast.streaming.feed import (
    FeedCleaner,
    CurrentRowsUpserter,
    DailyMissingCounter,
    WeightLookupUpdater,
)
from shelfcast.streaming.keyed_table import KeyedTable
from shelfcast.streaming.models import IncrementalRidgeTrainer, StreamScorer
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, fail_before_publishing


@contextmanager
def stopped_stream(output: str):
    with pytest.raises(
        StreamingQueryException, match="Stopped"
    ), fail_before_publishing(output):
        yield


def deliver_in_two_batches(
    source_path: str, input_dir, start_query, output: str, redeliver: bool = False
):
    """Write a table as two random halves and run the streaming query after each.

    The second run fails just before publishing ``output`` and is then restarted.
    """
    table = pq.read_table(source_path)
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(table.num_rows), 2
    )
    input_dir.mkdir()
    pq.write_table(table.take(first_indices), input_dir / "first.parquet")
    start_query().awaitTermination()
    pq.write_table(table.take(second_indices), input_dir / "second.parquet")
    if redeliver:
        shutil.copy(input_dir / "first.parquet", input_dir / "again.parquet")
    with stopped_stream(output):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("kind", "output", "statement"),
    [
        pytest.param(FeedCleaner, "rows", streams_sql.STREAM_CLEAN_FEED, id="repairs"),
        pytest.param(
            CurrentRowsUpserter,
            "without_row_id",
            streams_sql.STREAM_UPSERT_ROWS,
            id="upserts",
        ),
        pytest.param(
            DailyMissingCounter,
            "counts",
            streams_sql.STREAM_MISSING_BY_DAY,
            id="counts",
        ),
        pytest.param(
            WeightLookupUpdater, "lookup", streams_sql.STREAM_WEIGHT_LOOKUP, id="lookup"
        ),
    ],
)
def test_feed_jobs_resume_without_data_loss_or_duplicates(
    spark, tiny_dir, tmp_path, kind, output, statement
):
    job = kind(spark, str(tmp_path / "out"))
    train_args = (
        []
        if kind is DailyMissingCounter
        else [read_table(spark, tiny_dir, "shelf_train")]
    )

    def start_query():
        return job.start(
            stream_table(spark, str(tmp_path), "feed", retail.FEED_SCHEMA), *train_args
        )

    deliver_in_two_batches(
        f"{tiny_dir}/shelf_feed.parquet",
        tmp_path / "feed.parquet",
        start_query,
        output,
        redeliver=True,
    )
    assert_matches_sql(job.read(), statement, tiny_dir)


def test_streaming_scores_match_batch_scores(spark, tiny_dir, tmp_path):
    predictor = Trainer(read_table(spark, tiny_dir, "model_train")).fit()
    job = StreamScorer(spark, str(tmp_path / "out"), predictor)

    def start_query():
        return job.start(
            stream_table(spark, str(tmp_path), "rows", retail.ENCODED_SCHEMA)
        )

    deliver_in_two_batches(
        f"{tiny_dir}/model_test.parquet",
        tmp_path / "rows.parquet",
        start_query,
        "predictions",
    )
    assert_same_rows(
        job.read(),
        predictor.score(read_table(spark, tiny_dir, "model_test")),
        tolerance=0,
    )


def test_incremental_training_processes_each_row_exactly_once(
    spark, tiny_dir, tmp_path
):
    source_path = f"{tiny_dir}/model_train.parquet"
    job = IncrementalRidgeTrainer(spark, str(tmp_path / "out"))

    def start_query():
        return job.start(
            stream_table(spark, str(tmp_path), "rows", retail.ENCODED_LABELLED_SCHEMA)
        )

    assert job.predictor() is None
    deliver_in_two_batches(source_path, tmp_path / "rows.parquet", start_query, "ridge")
    train_pdf = pd.read_parquet(source_path)
    sample = brute_force.Sample.of(train_pdf)
    assert job.predictor().model.weights == pytest.approx(
        brute_force.ridge(sample.x, sample.y, 1)[0], rel=1e-9
    )
    assert job.unusable_rows().count() == len(train_pdf) - len(sample.y)


def test_keyed_table_upserts_and_deletes_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.create(
        create_local_table(
            spark, [("a", 0), ("b", 0), (None, 0)], "key string, value int"
        )
    )
    batches = [
        [("a", 1, True), (None, 1, False)],
        [("a", 2, False)],
        [("c", 3, False)],
        [("b", 4, True)],
    ]
    for version, changes in [*enumerate(batches, 1), (2, [("a", 9, False)])]:
        table.merge(
            create_local_table(
                spark, changes, "key string, value int, _removed boolean"
            ),
            version,
        )
    assert_same_rows(table.read(), [("a", 2), ("c", 3), (None, 1)])
    assert_same_rows(table.read(before=2), [("b", 0), (None, 1)])


def test_small_batch_reads_and_rewrites_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(1000).selectExpr("id", "0 AS value"))
    initial_files = set(table.read().inputFiles())
    for version in (1, 2, 3):
        table.merge(
            create_local_table(spark, [(7, version)], "id long, value int"), version
        )
    matched_df = table.read(matching=create_local_table(spark, [(7,)], "id long"))
    written_partitions = {
        path.parent.name for path in tmp_path.glob("v000000000[123]*/*/*/*.parquet")
    }
    assert (
        len(written_partitions) == 1
        and {path.split("/")[-2] for path in matched_df.inputFiles()}
        == written_partitions
    )
    assert (
        len(initial_files) == 8
        and len(initial_files & set(table.read().inputFiles())) == 7
    )
    assert_same_rows(matched_df, [(7, 3)])
    assert_same_rows(table.read(), [(key, 3 * (key == 7)) for key in range(1000)])
