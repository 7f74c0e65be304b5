"""Helpers for comparing results regardless of row order, and for inspecting query plans and files."""

import math
from datetime import date
from importlib.resources import files
from pathlib import Path

import duckdb

from cabcordon.plans.definitions import load_sql_definition, render_query

SQL_DEFINITIONS = {
    Path(file.name).stem: load_sql_definition(Path(file.name).stem, package)
    for package in ("cabcordon.plans", "cabcordon.streaming")
    for file in (files(package) / "sql").iterdir()
    if file.name != "views.sql"
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir, statement):
    """Run a statement in DuckDB on the tables in ``data_dir``, and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{pattern}')"
            )
        result = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def select_rows(data_dir, query):
    """Run a query that may reference the shared views, and return its rows."""
    return run_sql(data_dir, render_query(query))[1]


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder):
    """Return the path and modification time of every file under ``folder``."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def assert_matches_sql(df, data_dir, statement):
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert df.dtypes == expected_dtypes
    assert_rows(df, expected_rows)


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that a DataFrame contains exactly the expected rows in any order, with a tolerance for doubles."""
    actual = sorted(map(tuple, df.collect()), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:9]} {expected[:9]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _order(row):
    def sort_key(value):
        if value is None:
            return (0, 0)
        return (1, value if isinstance(value, str | date | int) else round(value, 6))

    return [sort_key(value) for value in row]
