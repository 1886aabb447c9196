"""Test imputation and dictionary encoding on tables small enough to check by hand."""

import statistics
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators.encoding import Dictionary
from shelfcast.operators.fill_reports import FillTally
from shelfcast.operators.group_values import GroupingLevel, single_column_levels
from shelfcast.operators.imputation import Imputer, ImputationStep
from shelfcast.sources.tables import create_local_table
from tests.support import assert_same_rows

REFERENCE_STATISTICS = {
    "mode": lambda values: min(
        Counter(values).items(), key=lambda entry: (-entry[1], entry[0])
    )[0],
    "first": lambda values: values[0],
    "unanimous": lambda values: values[0] if len(set(values)) == 1 else None,
    "median": statistics.median,
}


def create_table_with_row_ids(spark, rows, schema="a string, b string, x double"):
    return create_local_table(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        f"row_id long, {schema}",
    )


def filled(spark, rows, *steps) -> list[tuple]:
    df = create_table_with_row_ids(spark, rows).repartition(3)
    imputed_df = Imputer.fit(df, {"x": steps}).fill_with_sources(df)
    return [(row.x, row.x_source) for row in sorted(imputed_df.collect())]


def reference_impute(rows, step) -> list[tuple]:
    def impute_value(a, b):
        for level in step.levels:
            group_key = {
                key: value for key, value in zip("ab", (a, b)) if key in level.keys
            }
            observed = [
                row[2]
                for row in rows
                if row[2] is not None
                and group_key.items() <= dict(zip("ab", row)).items()
            ]
            if None not in group_key.values() and len(observed) >= level.min_support:
                if (
                    value := REFERENCE_STATISTICS[step.statistic](observed)
                ) is not None:
                    return value, level.name
        return None, "missing"

    return [impute_value(a, b) if x is None else (x, "given") for a, b, x in rows]


KEYS_STRATEGY = st.sampled_from([None, "", "k", "K", "k "])


@pytest.mark.parametrize("statistic", REFERENCE_STATISTICS)
@settings(max_examples=3, deadline=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            KEYS_STRATEGY, KEYS_STRATEGY, st.sampled_from([None, -1.0, 0.5, 2.0])
        ),
        min_size=25,
        max_size=60,
    )
)
def test_imputation_matches_reference_implementation(spark, statistic, rows):
    step = ImputationStep(
        statistic,
        (
            GroupingLevel("pair", ("a", "b"), 2),
            *single_column_levels("b", "a"),
            GroupingLevel("overall"),
        ),
    )
    assert filled(spark, rows, step) == reference_impute(rows, step)


def test_mode_breaks_ties_by_smallest_value(spark):
    rows = [
        ("k", "", 2.0),
        ("k", "", 1.0),
        ("k", "", None),
        (None, "", 5.0),
        (None, "", None),
    ]
    assert filled(spark, rows, ImputationStep("mode", single_column_levels("a")))[
        2:
    ] == [(1.0, "a"), (5.0, "given"), (None, "missing")]


def test_imputed_values_are_visible_to_later_steps_but_not_within_a_step(spark):
    rows = [("k", "p", 1.0), ("k", "q", None), ("m", "q", None)]
    assert filled(
        spark, rows, ImputationStep("unanimous", single_column_levels("a", "b"))
    )[2] == (None, "missing")
    assert filled(
        spark,
        rows,
        ImputationStep("unanimous", single_column_levels("a")),
        ImputationStep("unanimous", single_column_levels("b")),
    )[2] == (1.0, "b")


@pytest.mark.parametrize("rows", [[], [("k", "p", None)]])
def test_imputes_nothing_without_observed_values(spark, rows):
    steps = ImputationStep("mode", (GroupingLevel("overall"),)), ImputationStep(
        "median", single_column_levels("a", "b")
    )
    assert filled(spark, rows, *steps) == [(None, "missing")] * len(rows)


def test_rejects_invalid_imputation_steps(spark):
    df = create_table_with_row_ids(spark, [])
    mode_by_a = ImputationStep("mode", single_column_levels("a"))
    with pytest.raises(ValueError, match="Unknown statistic"):
        ImputationStep("mean", single_column_levels("a"))
    with pytest.raises(ValueError, match="lacks the column.* colour"):
        Imputer.fit(df, {"x": [ImputationStep("mode", single_column_levels("colour"))]})
    with pytest.raises(ValueError, match="distinct names"):
        Imputer.fit(df, {"x": [mode_by_a, mode_by_a]})
    with pytest.raises(ValueError, match="must not be filled"):
        Imputer.fit(
            df,
            {
                "x": [mode_by_a],
                "a": [ImputationStep("mode", single_column_levels("b"))],
            },
        )


def test_dictionary_codes_follow_unicode_code_point_order(spark, as_if_large):
    values = ["", " ", "NA", "Z", "a", "é", "é", "￮", "🛒"]
    df = create_table_with_row_ids(
        spark, [(value,) for value in [*values, None]], "a string"
    )
    assert_same_rows(
        Dictionary.fit(df).encode(df), [*((i, float(i)) for i in range(9)), (9, None)]
    )


def test_extending_dictionary_preserves_existing_codes(spark):
    old_df, new_df = (
        create_table_with_row_ids(spark, [(value,) for value in values], "a string")
        for values in ("db", ["c", "a", "d", None])
    )
    dictionary = Dictionary.fit(old_df)
    assert_same_rows(
        dictionary.encode(new_df), [(0, 2.0), (1, 2.0), (2, 1.0), (3, None)]
    )
    extended_twice = dictionary.extend(new_df).extend(new_df)
    assert_same_rows(
        extended_twice.table, [("a", value, code) for code, value in enumerate("bdac")]
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_imputation_counts_are_collected_during_materialization(spark, copies):
    rows = enumerate([("a", 1.0), ("a", 1.0), ("a", None), (None, None)] * copies)
    df = create_local_table(
        spark,
        [(row_id, *row) for row_id, row in rows],
        "row_id long, key string, x double",
    )
    imputer = Imputer.fit(
        df, {"x": [ImputationStep("mode", single_column_levels("key"))]}
    )
    stored_df, counts = FillTally.while_storing(imputer, imputer.fill_with_sources(df))
    assert stored_df.count() == 4 * copies and counts.gaps == {
        "key": copies,
        "x": copies,
    }
    assert counts.sources == {
        "x": {"given": 2 * copies, "key": copies, "missing": copies}
    }
