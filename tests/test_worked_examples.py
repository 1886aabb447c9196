"""Tests for queries on small tables with hand-computed expected results."""

import math
import sys

import pytest
from pyspark.sql.functions import col

from shelfcast.operators.fill_reports import backtest
from shelfcast.plans import retail
from shelfcast.plans.retail import (
    ITEM,
    ITEM_TYPE,
    OUTLET,
    OUTLET_TYPE,
    PRICE,
    SALES,
    OUTLET_SIZE,
    VISIBILITY,
    WEIGHT,
    YEAR,
)
from shelfcast.queries import encoding, filling, ingest, profiling
from shelfcast.sources.tables import create_local_table
from tests.support import assert_same_rows

NAN = math.nan


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables and runs a query on them. Tables persist across calls."""

    def run_query(query, **tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


@pytest.fixture
def numbers(spark):
    """Return a factory that builds a numeric DataFrame from column values."""

    def create_df(**columns):
        schema = ", ".join(["row_id long", *(f"{name} double" for name in columns)])
        return create_local_table(
            spark,
            [(row_id, *values) for row_id, values in enumerate(zip(*columns.values()))],
            schema,
        )

    return create_df


@pytest.fixture
def shelf(spark):
    """Return a factory that builds a raw retail DataFrame with unspecified data columns set to null."""

    def create_df(column_names, *rows):
        full_rows = [
            (row_id, *map(dict(zip(column_names, values)).get, retail.COLUMN_TYPES))
            for row_id, values in enumerate(rows)
        ]
        return create_local_table(
            spark, full_rows, f"row_id long, {retail.DATA_SCHEMA}"
        )

    return create_df


def test_schema_inference_uses_string_for_thousands_separators_and_double_for_nulls(
    spark, run
):
    lines = [
        f"{ITEM},{OUTLET},Grouped,Huge,None",
        "1,NA,3,9223372036854775808,",
        '-2,4,"1,200",1',
        "x,x,x,x,x,x",
    ]
    rows = [(line_id, "train.csv", line) for line_id, line in enumerate(lines)]
    lines_df = create_local_table(
        spark, rows, "line_id long, file_name string, line string"
    )
    expected = zip(
        range(1, 6),
        lines[0].split(","),
        ["bigint", "double", "string", "double", "double"],
        [0, 1, 0, 0, 2],
    )
    assert_same_rows(
        run(ingest.csv_schema_inference, csv_lines=lines_df).drop("file_name"),
        list(expected),
    )


def test_missing_category_shifts_subsequent_codes(run, shelf):
    train_df = shelf([ITEM_TYPE], *"Babbd")
    test_df = shelf([ITEM_TYPE], *"Bbcd")
    expected = [
        (ITEM_TYPE, "a", 1, None, 1, 0),
        (ITEM_TYPE, "b", 2, 1, 2, 1),
        (ITEM_TYPE, "c", None, 2, 0, 1),
    ]
    assert_same_rows(
        run(encoding.code_mismatch_report, shelf_train=train_df, shelf_test=test_df),
        expected,
    )


def test_crosstab_counts_margins_and_row_shares(run, shelf):
    train_df = shelf(
        [ITEM_TYPE, WEIGHT, YEAR, OUTLET_SIZE],
        ("tea", 1.0, 1999, "S"),
        ("tea", 1.0, 1999, "S"),
        ("tea", 2.0, 1999, "L"),
        ("Tea", 2.0, 2005, "L"),
        ("tea", NAN, 2005, None),
        (None, 1.0, None, "M"),
    )
    expected_cells = [
        ("tea", 1.0, 2, 3, 2),
        ("tea", 2.0, 1, 3, 2),
        ("Tea", 2.0, 1, 1, 2),
    ]
    assert_same_rows(run(profiling.crosstab, shelf_train=train_df), expected_cells)
    weight_shares = [
        ("tea", 1.0, 2, 2 / 3),
        ("tea", 2.0, 1, 1 / 3),
        ("Tea", 2.0, 1, 1.0),
    ]
    assert_same_rows(
        run(profiling.weight_row_share), [(ITEM_TYPE, *row) for row in weight_shares]
    )
    size_shares = [
        ("1999", "S", 2, 2 / 3),
        ("1999", "L", 1, 1 / 3),
        ("2005", "S", 0, 0.0),
        ("2005", "L", 1, 1.0),
    ]
    assert_same_rows(
        run(profiling.crosstab_row_share), [(YEAR, *row) for row in size_shares]
    )


def test_mixed_group_report_counts_mixed_groups_and_their_missing_values(run, shelf):
    rows = [
        ("mall", "S"),
        ("mall", "L"),
        ("mall", None),
        ("kiosk", "S"),
        ("kiosk", None),
        (None, "M"),
        (None, "S"),
    ]
    report_df = run(
        profiling.mixed_group_report,
        shelf_train=shelf([OUTLET_TYPE, OUTLET_SIZE], *rows),
    )
    unmixed_rows = [
        (OUTLET_SIZE, predictor, 0, None, None, 0, 0, 2)
        for predictor in (retail.LOCATION_TYPE, YEAR)
    ]
    assert_same_rows(
        report_df.filter(col("target") == OUTLET_SIZE),
        [(OUTLET_SIZE, OUTLET_TYPE, 1, "mall", None, 1, 1, 2), *unmixed_rows],
    )


def test_median_fill_report_measures_imputation_coverage(run, shelf):
    observed_rows = [
        ("a", "x", 0.1),
        ("a", "x", 0.2),
        ("a", "x", 0.4),
        ("b", None, 0.8),
    ]
    missing_rows = [
        ("a", "x", 0.0),
        ("c", "x", NAN),
        ("a", "y", None),
        ("b", None, -0.0),
    ]
    report_df = run(
        filling.median_fill_report,
        shelf_train=shelf([ITEM, OUTLET, VISIBILITY], *observed_rows, *missing_rows),
    )
    assert_same_rows(report_df, [(4, 2, 2, 1, 2, 1, 0.3)])


def test_float32_loss_profile_reports_precision_loss(run, shelf):
    train_df = shelf(
        [WEIGHT, VISIBILITY, PRICE, SALES],
        (0.5, 1 + 2**-30, 2.0**24 + 1, NAN),
        (0.25, None, 1.0, math.inf),
    )
    report_df = run(
        profiling.float32_loss_profile,
        shelf_train=train_df,
        shelf_test=train_df.drop(SALES),
    )
    losses = [(WEIGHT, 0.0, True), (VISIBILITY, 2**-30, True), (PRICE, 1.0, False)]
    expected = [(split, *loss) for split in ("train", "test") for loss in losses] + [
        ("train", SALES, None, True)
    ]
    assert_same_rows(report_df, expected, tolerance=0)


def test_backtest_reports_imputation_errors_on_masked_values(shelf):
    observed_rows = [("a", 2.0), ("a", 2.0), ("b", 5.0)]
    masked_rows = [("a", 2.0), ("a", 3.0), ("c", 9.0), ("c", None)]
    report_df = backtest(
        shelf([ITEM, WEIGHT], *observed_rows, *masked_rows),
        retail.RECIPE.fills,
        col("row_id") >= len(observed_rows),
    )
    assert_same_rows(
        report_df,
        [(WEIGHT, "key_mode", 2, 1, 0.5), (WEIGHT, "overall_mode", 1, 0, 7.0)],
    )
