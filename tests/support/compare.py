"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from fleetwake.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/**/*.parquet" if Path(path).is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0.0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the ``actual`` DataFrame matches the ``expected`` list of tuples in any order."""
    actual = sorted(to_tuples(actual.toArrow()), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual, sql, data_dir):
    """Assert that column names, types and rows match the DuckDB result; return the row count."""
    expected = run_sql(sql, data_dir)
    schema = actual.limit(0).toArrow().schema
    assert (
        schema.names == expected.schema.names
    ), f"{schema.names} != {expected.schema.names}"
    assert (
        schema.types == expected.schema.types
    ), f"{schema.types} != {expected.schema.types}"
    assert_same_rows(actual, to_tuples(expected))
    return expected.num_rows
