"""Helpers to compare results with expected rows or DuckDB, and to inspect query plans and files."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error cannot change the order."""

    def sort_key(row: tuple):
        exact = [repr(value) for value in row if not isinstance(value, float | None)]
        rounded = [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]
        return exact, rounded, [value is None for value in row]

    return sorted(map(tuple, rows), key=sort_key)


def is_same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(is_same, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, types)
        ), f"{result.dtypes} != {types}"
        assert_same_rows(result.collect(), expected.fetchall())


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[object, Future]]:
    """Submit `check` with the parameters of each selected test that uses the calling fixture.

    A small query uses only one core, so running several concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {test: pool.submit(check, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


def get_query_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def snapshot_files(folder: Path) -> dict[Path, tuple[int, bytes]]:
    """Return the modification time and contents of every file under a folder, to detect changes."""
    files = [path for path in folder.rglob("*") if path.is_file()]
    assert files, f"There is nothing below {folder}"
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}
