"""Test that small lookups are inlined without a join and return the same results as a join."""

import datetime
import math
from decimal import Decimal

import pytest

from shelfcast.operators.encoding import Dictionary
from shelfcast.operators.group_values import single_column_levels
from shelfcast.operators.imputation import Imputer, ImputationStep
from shelfcast.operators.lookups import Lookup, TableSize, build_lookups_by_part
from shelfcast.sources.tables import create_local_table
from tests.support import assert_same_rows
from tests.test_scale import get_query_plan


def test_only_high_cardinality_columns_are_joined(spark, capsys):
    columns = (
        "id AS row_id",
        "string(id) AS item",
        "string(id % 3) AS kind",
        "if(id < 9, NULL, id % 3) AS x",
    )
    df = spark.range(300).selectExpr(*columns)
    imputed_df = Imputer.fit(
        df, {"x": [ImputationStep("unanimous", single_column_levels("kind"))]}
    ).fill(df)
    encoded_df = Dictionary.fit(df).encode(imputed_df)
    assert get_query_plan(encoded_df, capsys).count("Join type") == 1
    assert_same_rows(
        encoded_df.drop("item"),
        [(row_id, row_id % 3, row_id % 3) for row_id in range(300)],
    )


@pytest.mark.parametrize(
    "kind, keys, asked_kind, others",
    [
        ("string", ["", "a", "A", "it's \\ é😀"], "string", ["a ", "b"]),
        ("double", [0.0, math.nan, math.inf, 0.1 + 0.2], "double", [-0.0, 0.3]),
        ("float", [0.1], "float", [0.2]),
        ("bigint", [1, 2**63 - 1], "bigint", [2**63 - 2]),
        ("decimal(9, 2)", [Decimal("1.50")], "decimal(9, 2)", [Decimal("1.51")]),
        ("bigint", [1999], "double", [1999.5]),
        ("timestamp_ntz", [datetime.datetime(2024, 3, 31, 2, 30)], "timestamp_ntz", []),
        ("string", [], "string", ["a"]),
    ],
)
def test_inline_lookup_matches_join_for_edge_case_keys(
    spark, kind, keys, asked_kind, others
):
    entries = [("one", key, index + 0.1) for index, key in enumerate(keys)]
    lookup_df = create_local_table(spark, entries, f"part string, k {kind}, v double")
    sizes = {"one": TableSize(len(keys), 48 * len(keys))}
    lookup = build_lookups_by_part(
        lookup_df, "part", {"one": {"key": "k", "value": "v"}}, sizes
    )["one"]
    input_df = create_local_table(
        spark, enumerate([*keys, *keys, *others, None]), f"id int, key {asked_kind}"
    )
    joined_df = Lookup(lookup.table, lookup.keys, lookup.size).attach(input_df)
    assert_same_rows(
        lookup.attach(input_df).select("id", "value"),
        joined_df.select("id", "value"),
        tolerance=0,
    )
