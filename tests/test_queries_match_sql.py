"""Test every query that has reference SQL against DuckDB on sample, edge-case and empty tables."""

import importlib

import pytest

from ordersift.cli import discover_queries
from tests.comparison import assert_matches_sql, run_checks_concurrently

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# Other test modules check these against brute-force implementations, exact results or held-out data.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_counts",
    "approx_frequent_values",
    "approx_quantiles",
    "csv_damage_check",
    "csv_damaged_load",
    "profit_model",
    "sampled_target_points",
    "unusual_orders",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, awkward_tables, empty_tables):
    table_dirs = {
        "sample": sample_tables,
        "awkward": awkward_tables,
        "empty": empty_tables,
    }

    def compare(name: str, kind: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, table_dirs[kind]),
            SQL_STATEMENTS[name],
            table_dirs[kind],
        )

    yield from run_checks_concurrently(request, compare)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(request, comparisons, name, kind):
    comparisons[request.node].result()


def test_every_query_has_reference_sql_or_is_exempt():
    assert QUERIES.keys() - SQL_STATEMENTS.keys() == QUERIES_WITHOUT_SQL
