"""Tests for the number of full table scans made by imputation and its reports."""

from unittest import mock

import pytest
from pyspark.sql.functions import udf

from shelfcast.operators import imputation, profiling
from shelfcast.operators.group_values import GroupingLevel, single_column_levels
from shelfcast.operators.imputation import Imputer, ImputationStep
from shelfcast.plans.cleaning import clean_table
from shelfcast.plans.recipe import CleaningRecipe
from shelfcast.sources.tables import create_local_table
from tests.support import assert_same_rows

SIZE_FILLS = {
    "size": [
        ImputationStep("mode", single_column_levels("shop")),
        ImputationStep(
            "unanimous",
            (*single_column_levels("kind"), GroupingLevel("age", ("age",), 3)),
        ),
    ]
}
EDGE_CASE_SHOPS = [
    *[("a", "mall", 1, "small")] * 3,
    *[("a", "mall", 1, "large")] * 2,
    ("a", "kiosk", 2, None),
    ("tied", "hall", 3, "small"),
    ("tied", "hall", 3, ""),
    *[(None, None, 4, "large")] * 3,
    ("by kind", "kiosk", 4, None),
    ("by age", "mall", 4, None),
    *[("unknown", "hall", 2, None)] * 2,
    (None, None, None, None),
]


def create_shops_table(spark, rows):
    """Create a shops DataFrame in which each pair of consecutive rows shares a `row_id`."""
    rows_with_ids = [(index // 2, *row) for index, row in enumerate(rows)]
    return create_local_table(
        spark,
        rows_with_ids,
        "row_id long, shop string, kind string, age long, size string",
    )


def with_read_counter(df):
    """Return an instrumented DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)
    count_row = udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    return df.filter(count_row()), counter


def test_fitting_string_column_steps_scans_table_once(spark):
    df, rows_read = with_read_counter(create_shops_table(spark, EDGE_CASE_SHOPS))
    Imputer.fit(df, SIZE_FILLS)
    assert rows_read.value == len(EDGE_CASE_SHOPS)


def test_inconsistent_string_column_groups_are_detected_from_value_counts(
    spark, tmp_path
):
    with mock.patch.object(
        profiling, "value_ranges", wraps=profiling.value_ranges
    ) as value_ranges_spy:
        clean_table(
            create_shops_table(spark, EDGE_CASE_SHOPS),
            str(tmp_path),
            CleaningRecipe(("size",), SIZE_FILLS),
        )
    assert value_ranges_spy.call_args.args[0].columns == [
        "shop",
        "kind",
        "age",
        "size",
        "_repeats",
    ]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_SHOPS, EDGE_CASE_SHOPS[-3:], []],
    ids=["odd", "all gaps", "empty"],
)
def test_imputation_and_report_from_value_counts_match_raw_rows(
    spark, tmp_path, monkeypatch, rows
):
    df = create_shops_table(spark, rows)
    recipe = CleaningRecipe(("size",), SIZE_FILLS)
    from_counts = clean_table(df, f"{tmp_path}/counted", recipe)
    monkeypatch.setattr(imputation, "FROM_COUNTS", ())
    from_rows = clean_table(df, f"{tmp_path}/plain", recipe)
    assert from_counts.report() == from_rows.report()
    assert_same_rows(from_counts.table(), from_rows.table())
    for actual, expected in zip(
        from_counts.imputer().columns["size"],
        from_rows.imputer().columns["size"],
        strict=True,
    ):
        assert_same_rows(actual.table, expected.table)


def test_large_lookups_find_missing_values_in_one_scan(spark, as_if_large):
    rows = [
        ("a", "x", 1.0),
        ("a", "y", None),
        ("b", "y", None),
        (None, "z", 2.0),
        (None, "z", 2.0),
        (None, None, None),
    ]
    schema = "row_id long, item string, kind string, x double"
    df, rows_read = with_read_counter(
        create_local_table(
            spark, [(index, *row) for index, row in enumerate(rows)], schema
        )
    )
    steps = [
        ImputationStep("mode", single_column_levels("item")),
        ImputationStep("unanimous", single_column_levels("kind")),
        ImputationStep("mode", (GroupingLevel("overall"),)),
    ]
    imputer = Imputer.fit(df, {"x": steps})
    assert rows_read.value == (len(steps) + 1) * len(rows)
    rows_read.value = 0
    imputed_df = imputer.fill_with_sources(df).select("row_id", "x", "x_source")
    expected = [
        (1.0, "given"),
        (1.0, "item"),
        (1.0, "kind"),
        (2.0, "given"),
        (2.0, "given"),
        (1.0, "overall"),
    ]
    assert_same_rows(imputed_df, [(index, *row) for index, row in enumerate(expected)])
    assert rows_read.value == 2 * len(rows)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([("a", None, None, "tiny")], [(0, "tiny")]),
        (
            [("a", None, None, None)] * 2 + [(None,) * 4],
            [(0, "small")] * 4 + [(1, None)],
        ),
    ],
    ids=["empty", "no gaps", "a repeated row number"],
)
def test_large_lookups_impute_edge_case_batches(spark, as_if_large, rows, expected):
    imputer = Imputer.fit(create_shops_table(spark, EDGE_CASE_SHOPS), SIZE_FILLS)
    assert_same_rows(
        imputer.fill(create_shops_table(spark, rows)).select("row_id", "size"), expected
    )
