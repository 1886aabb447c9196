"""Tests that a single counting pass determines the holdout split, its folds and the folds of the full dataset."""

from unittest import mock

import pytest

from shelfcast.models.tuning import cross_validate, search_grid
from shelfcast.operators import splitting
from shelfcast.operators.splitting import (
    SplitCounts,
    exact_holdout,
    compute_split_counts,
    with_shuffled_position,
)
from shelfcast.plans.training import Trainer
from tests.support import assert_same_rows


def build_verified_census(df, fraction=0.35) -> SplitCounts:
    """Return the split counts for `df` after asserting that they assign rows the same way as separate counts."""
    row_count = df.count()
    split_counts = compute_split_counts(df, row_count, fraction)
    holdout_df = df.filter(exact_holdout(df, fraction))
    assert_same_rows(
        df.filter(exact_holdout(df, fraction, digest_rows=split_counts.digest_rows)),
        holdout_df,
    )
    for subset_df, counts in (
        (df, split_counts.bucket_rows),
        (holdout_df, split_counts.held_bucket_rows),
    ):
        assert_same_rows(
            with_shuffled_position(subset_df, row_count, bucket_rows=counts),
            with_shuffled_position(subset_df, row_count),
        )
    return split_counts


def test_tuning_and_cross_validation_count_rows_once(spark):
    df = spark.range(3000).selectExpr(
        "id AS row_id", "if(id % 50 = 0, NULL, sin(id)) AS x", "sin(id) + id % 3 AS y"
    )
    trainer = Trainer(df, identifiers=())
    df_class = type(df)
    with mock.patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as collect_spy:
        search = trainer.tune()
        scores = trainer.cross_validate()
    assert collect_spy.call_count == 1
    assert search.mean_rmse == pytest.approx(
        search_grid(trainer.family, trainer.examples).mean_rmse, rel=1e-12
    )
    assert scores.rmse == pytest.approx(
        cross_validate(trainer.family, trainer.examples, search.best).rmse, rel=1e-12
    )


@pytest.mark.parametrize(
    "rows, share", [(1, 0.35), (9000, 0.35), (9000, 1.0), (9000, 0.001)]
)
def test_split_counts_include_only_digests_near_holdout_cutoff(spark, rows, share):
    assert (
        0
        < len(
            build_verified_census(
                spark.range(-5, rows - 5).toDF("row_id"), share
            ).digest_rows
        )
        < 1000
    )


def test_split_counts_size_is_bounded_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(splitting, "SEARCH_DIGITS", 1)
    monkeypatch.setattr(splitting, "LAST_PASS_ROWS", 100)
    monkeypatch.setattr(splitting, "BUCKET_ROWS", 500)
    split_counts = build_verified_census(spark.range(9000).toDF("row_id"))
    assert (
        0
        < len(split_counts.digest_rows)
        <= 100
        + 2 * (len(split_counts.bucket_rows) + len(split_counts.held_bucket_rows))
    )


def test_split_counts_remain_valid_when_parallelism_changes(spark):
    df = spark.range(300).toDF("row_id")
    with mock.patch.object(splitting, "_buckets_for", return_value=3):
        counts = compute_split_counts(df, 300).bucket_rows
    assert_same_rows(
        with_shuffled_position(df, 300, bucket_rows=counts),
        with_shuffled_position(df, 300),
    )


def test_duplicate_row_ids_are_assigned_consistently(spark):
    assert build_verified_census(
        spark.range(3001).selectExpr("id div 2 AS row_id")
    ).digest_rows


@pytest.mark.parametrize(
    "place, ends_as_expected", [(0, False), (350, True), (999, False)]
)
def test_skewed_row_id_can_shift_holdout_cutoff(spark, place, ends_as_expected):
    ids_df = spark.range(1000).toDF("row_id")
    skewed_id = ids_df.orderBy(splitting.shuffle_key("holdout")).collect()[place].row_id
    split_counts = build_verified_census(
        spark.range(3000).selectExpr(f"if(id < 1000, id, {skewed_id}) AS row_id")
    )
    assert (
        split_counts.bucket_rows and bool(split_counts.digest_rows) == ends_as_expected
    )


def test_split_counts_are_empty_for_empty_table_or_null_row_ids(spark):
    assert build_verified_census(spark.range(0).toDF("row_id")) == SplitCounts()
    assert (
        compute_split_counts(
            spark.range(100).selectExpr("nullif(id, 7) AS row_id"), 100
        )
        == SplitCounts()
    )
