"""Tests that each named query matches its reference SQL on sample data, conflicting rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallbook.operators.ordered import HOT_GROUP_SETTING
from stallbook.plans.catalog import QUERIES, get_reference_sql
from stallbook.sources.scratch import BROADCAST_SETTING
from tests.comparison import assert_same_table, run_sql

# For queries that generate IDs, the reference SQL omits the generated ID columns.
SQL_BY_QUERY = {
    name: sql
    for name in QUERIES
    if (sql := get_reference_sql(name) or get_reference_sql(f"{name}_without_ids"))
}


@pytest.fixture(scope="module")
def inputs(spark, sample_dir, chaos_dir, empty_dir):
    """Return the session and directory for each dataset. The chaos session forces the large-table code paths."""
    large_table_session = spark.newSession()
    large_table_session.conf.set(HOT_GROUP_SETTING, "3")
    large_table_session.conf.set(BROADCAST_SETTING, "-1")
    return {
        "sample": (spark, sample_dir("sf0.01")),
        "chaos": (large_table_session, chaos_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Submit the selected cases to a thread pool up front, since inputs this small leave most cores idle."""

    def run_query(name: str, data: str):
        return QUERIES[name](*inputs[data]).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "chaos", "empty"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, inputs, name, data):
    actual = results[name, data].result()
    expected = run_sql(inputs[data][1], SQL_BY_QUERY[name])
    assert_same_table(
        actual if get_reference_sql(name) else actual.select(expected.column_names),
        expected,
    )
    assert actual.num_rows or data != "sample"


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_BY_QUERY.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    results, name, data
):
    assert results[name, data].result().num_rows == 0
