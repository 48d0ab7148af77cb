"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecast_lake.plans import statements
from forecast_lake.plans.catalogue import get_all_queries
from tests.duck import assert_matches_sql

STATEMENTS = statements.load()


@pytest.fixture(scope="module")
def runs(request, spark, cluster_like, data_dir, odd_dir):
    """Run the selected cases in a thread pool, as a single query leaves most cores idle."""
    inputs = {"test_data": (spark, data_dir), "odd_rows": (cluster_like, odd_dir)}

    def run_query(name, tables):
        session, input_dir = inputs[tables]
        return get_all_queries()[name](session, input_dir).toArrow(), input_dir

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["test_data", "odd_rows"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(runs, name, tables):
    result, input_dir = runs[name, tables].result()
    assert result.num_rows > 0
    assert_matches_sql(result, STATEMENTS[name], input_dir)
