"""Tests for query plans and result ordering on realistic, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.support import get_all_queries

QUERIES = get_all_queries()

# Sort columns for each query. Nulls sort lowest, and a "-" prefix means descending order.
EXPECTED_SORT_KEYS = {
    "avg_cost_by_category": ["-avg_cost"],
    "bottom_products": ["total_revenue", "product_name"],
    "category_share": ["-totalsales"],
    "customer_segments": ["-total_customer"],
    "customers_by_country": ["-total_customers"],
    "customers_by_gender": ["-total_customers"],
    "fewest_order_customers": ["total_order", "customer_key"],
    "preview_repairs": ["sls_sales", "sls_quantity", "sls_price"],
    "product_cost_segments": ["-total_products"],
    "product_hierarchy": ["category", "subcategory", "product_name"],
    "product_yoy": ["product_name", "order_year"],
    "products_by_category": ["-total_product"],
    "profile_source_conflicts": ["cst_gndr", "gen"],
    "quantity_by_country": ["-total_quantity"],
    "revenue_by_category": ["-total_revenue"],
    "revenue_by_customer": ["-total_revenue"],
    "running_sales_monthly": ["order_date"],
    "sales_by_month_of_year": ["order_month"],
    "sales_by_year": ["order_year"],
    "sales_by_year_month": ["order_date"],
    "top_customers": ["-total_revenue", "customer_key"],
    "top_products": ["-total_revenue", "product_name"],
}


@pytest.fixture(scope="module", params=["snapshot", "odd_snapshot", "empty_snapshot"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since no single query saturates the cores on tables this small."""
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(query):
        df = query(spark, folder)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, query in QUERIES.items()
            if name in names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_without_python_workers_or_cross_joins(results, name):
    _, plan = results[name].result()
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Cartesian", "NestedLoop")
        if keyword in plan
    ]


@pytest.mark.parametrize("name", EXPECTED_SORT_KEYS)
def test_result_is_sorted(results, name):
    actual = results[name].result()[0].to_pylist()
    expected = list(actual)
    for key in reversed(EXPECTED_SORT_KEYS[name]):
        column = key.lstrip("-")
        expected.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=key != column,
        )
    assert actual == expected
