"""Test profiling reports that have no reference SQL against dense contingency tables and exact counts."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators import dependence, precision
from shelfcast.plans.retail import (
    CANDIDATE_PREDICTORS,
    LOCATION_TYPE,
    OUTLET,
    OUTLET_TYPE,
    OUTLET_SIZE,
    VISIBILITY,
)
from shelfcast.queries import filling, profiling
from shelfcast.sources.tables import create_local_table
from tests import brute_force
from tests.support import assert_same_rows


def read_train(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/shelf_train.parquet").replace(
        {VISIBILITY: {0.0: np.nan}}
    )


def reference_chi_square_test(
    pdf: pd.DataFrame, row_variable: str, column_variable: str
) -> tuple:
    contingency_table = (
        pdf.groupby([row_variable, column_variable])
        .size()
        .unstack(fill_value=0)
        .to_numpy()
    )
    dof, statistic = brute_force.chi_square(contingency_table)
    return (
        int(contingency_table.sum()),
        dof,
        statistic,
        brute_force.chi_square_p_value(statistic, dof),
    )


def test_chi_square_stratified_by_outlet_type(spark, odd_dir):
    non_null_pdf = read_train(odd_dir).dropna(
        subset=[OUTLET_TYPE, LOCATION_TYPE, OUTLET_SIZE]
    )
    expected = [
        (name, *reference_chi_square_test(group, LOCATION_TYPE, OUTLET_SIZE))
        for name, group in non_null_pdf.groupby(OUTLET_TYPE)
    ]
    assert_same_rows(profiling.chi_square(spark, odd_dir), expected)


def test_dependency_screen_handles_high_cardinality_columns(
    spark, tiny_dir, as_if_large
):
    train_pdf = read_train(tiny_dir)
    pairs = [
        (target, predictor)
        for target, predictors in CANDIDATE_PREDICTORS.items()
        for predictor in predictors
    ]
    expected = [(*pair, *reference_chi_square_test(train_pdf, *pair)) for pair in pairs]
    assert_same_rows(profiling.dependency_screen(spark, tiny_dir), expected, 1e-8)


def test_2x2_tables_use_yates_correction_and_single_row_tables_are_independent(spark):
    contingency_tables = {
        "plain": [[10, 3], [2, 9]],
        "diagonal": [[4, 0], [0, 5]],
        "even": [[3, 3], [3, 4]],
        "flat": [[2, 5]],
    }
    cells = [
        (name, *position, n)
        for name, counts in contingency_tables.items()
        for position, n in np.ndenumerate(counts)
    ]
    rows = [(name, str(a), float(b)) for name, a, b, n in cells for _ in range(n)]
    rows += [("plain", None, 1.0), ("plain", "0", None), (None, "0", 1.0)]
    pdf = pd.DataFrame(rows, columns=["kind", "a", "b"])
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    df = create_local_table(
        spark, indexed_rows, "row_id long, kind string, a string, b double"
    )
    expected = [
        (name, *reference_chi_square_test(group, "a", "b"))
        for name, group in pdf.groupby("kind")
    ]
    assert_same_rows(dependence.stratified_chi_square(df, "kind", "a", "b"), expected)


def test_column_pair_without_complete_rows_is_still_reported(spark):
    df = create_local_table(
        spark, [(1, "x", None), (2, None, 1.0)], "row_id long, a string, b double"
    )
    assert_same_rows(
        dependence.screen_dependencies(df, {"b": ["a"]}), [("b", "a", 0, 0, 0.0, 1.0)]
    )


def test_approx_cardinalities_are_within_tolerance(spark, odd_dir):
    split_pdfs = {
        split: pd.read_parquet(f"{odd_dir}/shelf_{split}.parquet")
        for split in ("train", "test")
    }
    split_pdfs["both"] = pd.concat(split_pdfs.values(), join="inner")
    rows = profiling.approx_cardinalities(spark, odd_dir).collect()
    assert len(rows) == sum(len(pdf.columns) - 1 for pdf in split_pdfs.values())
    for row in rows:
        values = split_pdfs[row.split_name][row.column_name]
        assert row.known_rows == values.count()
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)


def test_approx_medians_are_within_rank_tolerance(spark, odd_dir):
    non_null_pdf = read_train(odd_dir).dropna(subset=VISIBILITY).assign(everything="")
    levels = {"outlet": OUTLET, "outlet_type": OUTLET_TYPE, "global": "everything"}
    groups = {
        (level, key): group[VISIBILITY]
        for level, column in levels.items()
        for key, group in non_null_pdf.groupby(column)
    }
    rows = filling.approx_group_medians(spark, odd_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        values = groups[row[:2]]
        assert (
            row.n == len(values)
            and min((values <= row.median).mean(), (values >= row.median).mean())
            >= 0.49
        )


@pytest.mark.parametrize(
    ("price", "year", "expected"),
    [
        (0.1, 1999, "float"),
        (float("inf"), None, "float"),
        (1234.5678901, 1999, "double"),
        (0.5, 2**24 + 1, "double"),
    ],
)
def test_float32_is_chosen_only_without_precision_loss(spark, price, year, expected):
    df = create_local_table(
        spark,
        [(2**40 + 1, price, year), (0, None, 2000)],
        "row_id long, price double, year long",
    )
    assert precision.choose_float_type(df) == expected
    assert [
        dtype for _, dtype in precision.cast_integers_to_floats(df, expected).dtypes
    ] == ["bigint", "double", expected]
