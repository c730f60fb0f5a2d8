"""Compare approximate query results with exact results."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyhouse.analytics import queries
from tests.support import run_reference_sql, collect_rows


@pytest.fixture(params=["snapshot", "odd_snapshot"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_frequent_keys_are_within_error_bounds(spark, folder):
    keys_sql = "SELECT sls_cust_id::VARCHAR, upper(rtrim(sls_prd_key, ' ')) FROM result"
    columns = zip(*collect_rows(run_reference_sql("silver_sales", folder, keys_sql)))
    approx_rows = collect_rows(queries.approx_frequent_keys(spark, folder))
    for column_name, values in zip(("sls_cust_id", "sls_prd_key"), columns):
        exact_counts = Counter(value for value in values if value is not None)
        total = exact_counts.total()
        estimates_by_key = {
            row[1]: row[2:] for row in approx_rows if row[0] == column_name
        }
        assert {
            key for key, count in exact_counts.items() if count >= total * 0.01
        } <= estimates_by_key.keys()
        for key, (estimate, total_lines) in estimates_by_key.items():
            assert exact_counts[key] >= total * 0.005
            assert (estimate, total_lines) == (
                pytest.approx(exact_counts[key], abs=total * 0.002),
                total,
            )
