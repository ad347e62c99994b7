"""Test every catalog query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadledger.plans.catalog import all_queries, sql_of
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return f"{data_root}/sf0.001"
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


def check(spark, data_dir, query):
    result_df = query(spark, data_dir)
    reference_sql = sql_of(query)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if reference_sql:
        assert_matches_sql(result_df, reference_sql, data_dir)
    else:
        assert result_df.toArrow().column_names == result_df.columns


@pytest.fixture(scope="module")
def checks(request, spark, data_dir):
    """Yield a future per selected query. Checks run concurrently because one small query leaves most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check, spark, data_dir, query)
            for name, query in QUERIES.items()
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
