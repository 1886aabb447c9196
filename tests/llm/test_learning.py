"""Test label validation and bounded hash-based sampling."""

from shelfcast.llm.learning import sample_by_hash, get_valid_labels, presample_by_hash
from shelfcast.sources.tables import create_local_table
from tests.support import assert_same_rows


def test_drops_null_conflicting_and_non_binary_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 2),
        (5, None),
        (None, 1),
    ]
    assert_same_rows(
        get_valid_labels(create_local_table(spark, rows, "doc_id long, label int")),
        [(1, 1), (2, 0)],
    )


def test_presampling_reduces_row_count_without_changing_sample(spark):
    df = spark.range(100_000)
    presampled_df = presample_by_hash(df.repartition(3), 100_000, 400, seed=1)
    assert (
        presampled_df.count() < 800
        and sample_by_hash(presampled_df, 400, seed=1).collect()
        == sample_by_hash(df, 400, seed=1).collect()
    )
