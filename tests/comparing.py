"""Helpers for collecting and comparing Spark and DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from almoner import crosscheck


def connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir, name):
    """Run the named reference SQL query against the tables in ``data_dir``."""
    return run_sql(data_dir, crosscheck.statement(name))


def collect_sorted(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def values(df, column):
    """Collect one column's values, preserving the DataFrame's row order."""
    return [row[column] for row in df.collect()]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring order."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(
            zip(*[table[name].to_pylist() for name in names], strict=True),
            key=_row_sort_key,
        )
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            differences = {
                name: (a, b)
                for name, a, b in zip(names, actual_row, expected_row, strict=True)
                if not _is_close(a, b)
            }
            assert not differences, f"{differences} in {actual_row}"


def _row_sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(a, b):
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )
