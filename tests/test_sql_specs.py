"""Tests that every query with a SQL spec returns the same rows as that spec on edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadtally import sql_specs
from roadtally.cli import available_queries
from tests.compare import assert_rows, run_sql

QUERIES_WITH_SQL_SPECS = sorted(set(available_queries()) & set(sql_specs.names()))


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Yield futures for each selected query's rows and executed plan. Small queries run concurrently to use idle cores."""

    def run_query(name):
        result_df = available_queries()[name](spark, odd_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in sorted(selected_queries)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPECS)
def test_query_matches_sql_spec_without_nested_loop_join(results, odd_dir, name):
    actual, plan = results[name].result()
    expected = run_sql(odd_dir, f"FROM {name}")
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_rows(actual, expected)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
