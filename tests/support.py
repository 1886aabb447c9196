"""Test helpers for comparing tables, overriding Spark config and simulating job failures."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa

from shelfcast.sources import files, versions


class Stopped(Exception):
    """Raised to simulate a process crash."""


def fail_before_publishing(output_name: str):
    """Return a patch that fails a job after it writes a version of the named output but before it publishes it."""

    def write_text_or_fail(spark, path, text):
        if f"/{output_name}/{versions.MARKERS}/" in path:
            raise Stopped(path)
        files.write_text(spark, path, text)

    return mock.patch.object(versions, "write_text", write_text_or_fail)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_glob}')"
            )
        return connection.sql(query).to_arrow_table()


def _row_sort_key(row):
    """Build a sort key that compares non-float values first, so that rounding differences cannot reorder rows."""
    exact_key = [
        (0, "") if value is None or isinstance(value, float) else (1, str(value))
        for value in row
    ]
    return exact_key, [
        float(f"{value:.7g}") if isinstance(value, float) else -math.inf
        for value in row
    ]


def collect_sorted_rows(table) -> list[tuple]:
    """Return the rows of a list, Spark DataFrame or Arrow table as sorted tuples."""
    if isinstance(table, list):
        return sorted(table, key=_row_sort_key)
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_row_sort_key
    )


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, int | float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same rows, ignoring order. Floats are compared within `tolerance`."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(result_df, query: str, data_dir: str, tolerance=1e-9):
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(actual, expected, tolerance)
