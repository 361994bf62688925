"""Tests that compare each SQL-expressible query with its reference SQL on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from starledger.session import session_settings
from tests.support import (
    SPARK_CONF_BY_DATASET,
    assert_matches_sql,
    get_executed_plan,
    get_public_functions,
)

# Approximate, random and catalog queries are tested separately.
WITHOUT_SQL = {
    "approx_distinct_buyers",
    "approx_frequent_keys",
    "approx_order_value_quantiles",
    "publish_reporting_views",
    "sampled_extract",
    "table_statistics",
}

# Only queries that use the exact JSON parser may send rows to Python workers.
JSON_PARSING_QUERIES = {
    "collated_key_clashes",
    "customer_json_audit",
    "customer_reload_diff",
    "primary_key_check",
    "shred_customers_lenient",
}

CASES = {
    name: (
        query,
        getattr(
            import_module(f"starledger.{package}.queries_sql"), f"{name.upper()}_SQL"
        ),
    )
    for package in ("plans", "streaming", "reports", "quality")
    for name, query in get_public_functions(
        import_module(f"starledger.{package}.queries")
    ).items()
    if name not in WITHOUT_SQL
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    data_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir")
        for dataset in SPARK_CONF_BY_DATASET
    }

    def compare(name, data):
        (query, sql), session = CASES[name], spark.newSession()
        with session_settings(session, SPARK_CONF_BY_DATASET[data]):
            result_df = query(session, data_dirs[data])
            assert_matches_sql(result_df, sql, data_dirs[data])
            return get_executed_plan(result_df)

    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql_without_cartesian_product(
    request, comparisons, name, data
):
    plan = comparisons[request.node].result()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]
    assert name in JSON_PARSING_QUERIES or not ("Arrow" in plan or "Pandas" in plan)
