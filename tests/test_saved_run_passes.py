"""Test that training from a raw table avoids unnecessary per-row work."""

from unittest import mock

from shelfcast.operators.fill_reports import FillTally
from shelfcast.operators.group_values import single_column_levels, medians
from shelfcast.plans import submission
from shelfcast.sources.tables import create_local_table
from tests.support import assert_same_rows
from tests.test_jobs import SMALL_RECIPE
from tests.test_scale import get_query_plan
from tests.test_submission_passes import OPTIONS, check_parsed_shops, create_shops_table


def test_training_uses_written_rows_without_reparsing(spark, tmp_path):
    with mock.patch.object(
        submission, "train_and_predict", side_effect=check_parsed_shops
    ) as mock_train:
        submission.train_from_raw_table(
            create_shops_table(spark), str(tmp_path), **OPTIONS
        )
    mock_train.assert_called_once()


def test_small_group_medians_avoid_collect_list(spark, capsys):
    groups = {
        "one": [5.0],
        "even": [8.0, 1.0, None, 4.0, 2.0],
        "tied": [3.0, 1.0, 3.0],
        "gaps": [None],
        None: [1.0],
    }
    rows = enumerate(
        (group, value) for group, values in groups.items() for value in values
    )
    df = create_local_table(
        spark, [(index, *row) for index, row in rows], "row_id long, g string, x double"
    )
    medians_df = medians(df, "x", single_column_levels("g"))
    assert "collect_list" not in get_query_plan(medians_df, capsys)
    assert_same_rows(
        medians_df,
        [("g", "one", 5.0, 1), ("g", "even", 3.0, 4), ("g", "tied", 3.0, 3)],
        tolerance=0,
    )


def test_imputation_counts_are_collected_without_dataframe_observe(spark):
    df = create_shops_table(spark)
    imputer = SMALL_RECIPE.fit(df)
    with mock.patch.object(type(df), "observe", side_effect=AssertionError):
        _, counts = FillTally.while_storing(imputer, imputer.fill_with_sources(df))
    assert counts.gaps == {"shop": 0, "area": 0, "sales": 1}
    assert counts.sources == {"area": {"given": 2, "missing": 0, "shop": 1}}
