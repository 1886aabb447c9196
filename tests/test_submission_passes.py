"""Tests that a submission avoids redundant scans, parsing and sorting."""

from unittest import mock

from shelfcast.operators import splitting
from shelfcast.plans import submission
from shelfcast.sources.tables import create_local_table
from tests.support import assert_same_rows
from tests.test_jobs import SMALL_RECIPE
from tests.test_scale import get_query_plan

OPTIONS = {"recipe": SMALL_RECIPE, "target": "sales"}


def create_shops_table(spark):
    rows = [
        (0, "north", 2.0, 10.0),
        (1, "north", None, 11.0),
        (2, "south", 0.1 + 0.2, None),
    ]
    return create_local_table(
        spark, rows, "row_id long, shop string, area double, sales double"
    )


def check_parsed_shops(train, test, *_, **__):
    assert_same_rows(
        train,
        [(0, 0.0, 2.0, 10.0), (1, 0.0, 2.0, 11.0), (2, 1.0, 0.1 + 0.2, None)],
        tolerance=0,
    )
    input_files = [
        path for df in (train, test) if df is not None for path in df.inputFiles()
    ]
    assert {path.rpartition(".")[2] for path in input_files} == {"parquet"}


def test_submission_trains_on_written_rows_without_reparsing(spark, tmp_path):
    with mock.patch.object(
        submission, "train_and_predict", side_effect=check_parsed_shops
    ) as train_mock:
        submission.submit_tables(
            create_shops_table(spark),
            create_shops_table(spark).drop("sales"),
            str(tmp_path),
            **OPTIONS
        )
    train_mock.assert_called_once()


def test_holdout_search_stops_early_when_few_rows_remain(spark, monkeypatch):
    monkeypatch.setattr(splitting, "SEARCH_DIGITS", 1)
    df = spark.range(9000).toDF("row_id")
    with mock.patch.object(
        splitting, "_prefix_counts", wraps=splitting._prefix_counts
    ) as prefix_counts_spy:
        assert df.filter(splitting.exact_holdout(df)).count() == 3150
    assert prefix_counts_spy.call_count == 2


def test_shuffled_positions_avoid_window_and_are_independent_of_buckets_and_filters(
    spark, monkeypatch, capsys
):
    df = spark.range(300).selectExpr("id % 200 AS row_id")
    expected = [
        (row.row_id, position)
        for position, row in enumerate(
            df.orderBy(splitting.shuffle_key("fold")).collect()
        )
    ]
    monkeypatch.setattr(splitting, "BUCKET_ROWS", 10)
    indexed_df = splitting.with_shuffled_position(df, 300)
    assert "Window" not in get_query_plan(indexed_df, capsys)
    assert_same_rows(indexed_df.repartition(3, "row_id"), expected)
    assert_same_rows(
        indexed_df.filter("row_id < 50").distinct(),
        [row for row in expected if row[0] < 50],
    )
