"""Check every query with an exact expected result against its reference SQL on typical, dirty and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_duckdb_query
from tillhouse.directory import discover_queries
from tillhouse.expected import load_expected_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_expected_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected case. Queries run concurrently because planning dominates on small inputs."""

    def run_query(name, source):
        return QUERIES[name](spark, source).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["source"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["source"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["generated", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, source):
    expected = run_duckdb_query(
        load_expected_sql(QUERIES[name]), request.getfixturevalue(source)
    )
    assert source == "empty" or expected.num_rows > 0
    assert_tables_equal(results[name, source].result(), expected)


@pytest.mark.parametrize("source", ["messy", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_handles_dirty_and_empty_input(
    results, name, source
):
    assert results[name, source].result().num_rows > 0 or source == "empty"
