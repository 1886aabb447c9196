"""Test that each corpus query with a DuckDB SQL equivalent returns the same rows as that SQL."""

import pytest

from shelfcast.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlaps,
        queries.nearest_vectors,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        query(spark, data_dir), getattr(queries_sql, query.__name__.upper()), data_dir
    )
