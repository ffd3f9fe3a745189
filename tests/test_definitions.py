"""Test each query against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barlake.plans.catalog import get_all_queries
from barlake.plans.definitions import list_sql_queries, load_query_sql
from tests.comparison import assert_same_table, run_sql


def compare_with_sql(spark, data_dir, name):
    expected = run_sql(load_query_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_table(get_all_queries()[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def comparisons(spark, awkward_dir, sample_dir, request):
    """Run the selected cases in a thread pool, since a single query on small tables leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir}
    cases = {
        item: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(
            compare_with_sql, spark, data_dirs[case["tables"]], case["name"]
        )
        for item, case in cases.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(comparisons, request, tables, name):
    comparisons[request.node].result()
