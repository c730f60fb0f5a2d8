"""Tests that compare query output on a small synthetic dataset with hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import (
    get_all_queries,
    count_rows_by_value,
    collect_rows,
    write_snapshot,
)

JAN_22 = date(2022, 1, 1)
FEB_22 = date(2022, 2, 1)
JAN_23 = date(2023, 1, 1)


def customer(customer_id: int, first_name: str | None, gender: str = "F"):
    return customer_id, f"K{customer_id}", first_name, "X", "S", gender, JAN_22


# Bo matches two countries, so the join fans out to surrogate keys 2 and 3 and counts each of Bo's sales
# lines twice. Ann has key 1 and Cy has key 4. Customer 9 and product PX have no matching dimension row.
INPUT_TABLES = {
    "crm_cust_info": [customer(1, "Ann"), customer(2, "Bo"), customer(3, "Cy")],
    "crm_cust_info_next": [
        customer(1, " Ann ", "f"),
        customer(2, None, "M"),
        customer(4, "Di"),
    ],
    "erp_cust_az12": [
        ("NASK1", date(2000, 12, 31), "F"),
        ("k2 ", None, None),
        (None, None, None),
    ],
    "erp_loc_a101": [
        ("K-1", "DE"),
        ("K-2", "DE"),
        ("K-2", "US"),
        ("K-7", "DE"),
        ("K-7", "DE"),
    ],
    "erp_px_cat_g1v2": [
        ("AA_BB", "Cycles", "City", "Yes"),
        (None, "Cycles", "City", "Yes"),
        *[("ZZ_ZZ ", " Parts", "City", None)] * 2,
        ("", " Parts", "City", ""),
    ],
    "crm_prd_info": [
        (1, "AA-BB-P1", "Bike", 10, "R", datetime(2022, 1, 1), None),
        (2, "AA-BB-P1", "Bike", 20, "R", datetime(2023, 1, 1), None),
        (3, "AA-BB-P2", "Bell", None, "R", datetime(2022, 2, 1), None),
        (4, "cc-dd-P3", "Axle", 5, "R", datetime(2022, 1, 1), None),
        (5, "cc-dd-P4", "Cap", 1, "R", datetime(2022, 1, 1), None),
        (6, "cc-dd-P5", "Lamp", 1, "R", datetime(2022, 1, 1), None),
    ],
    "crm_sales_details": [
        ("O1", "P1", 1, 20220110, 20220112, 20220111, 6000, 2, 3000),
        ("O2", "p1 ", 1, 20230101, 20230101, 0, None, 1, 4001),
        ("O3", "P2", 2, 20220131, 20220205, 20220205, 15, 1, 15),
        (None, "P3", 3, 20220201, 20220131, 0, 30, 3, 10),
        ("O4", "PX", 9, 20220115, 20220116, 0, 7, 1, 7),
        ("O4", "P4", None, 0, 0, 0, None, 1, None),
        (None, "P5", 3, 0, 0, 0, 8, 1, 8),
    ],
}

EXPECTED_RANKINGS = {
    "top_products": [
        ("Bike", 10_001),
        ("Axle", 30),
        ("Bell", 30),
        ("Lamp", 8),
        (None, 7),
    ],
    "bottom_products": [
        ("Cap", None),
        (None, 7),
        ("Lamp", 8),
        ("Axle", 30),
        ("Bell", 30),
    ],
    "top_customers": [
        (1, "Ann", "X", 10_001),
        (4, "Cy", "X", 38),
        (2, "Bo", "X", 15),
        (3, "Bo", "X", 15),
        (None, None, None, 7),
    ],
    "fewest_order_customers": [
        (4, "Cy", "X", 0),
        (None, None, None, 1),
        (2, "Bo", "X", 1),
    ],
}

EXPECTED_RESULTS = {
    "reconcile_layers": [
        (None, 2, 8, 0, 8, 2, 8, 1),
        (JAN_22, 3, 6022, 0, 6022, 4, 6037, 1),
        (FEB_22, 1, 30, 0, 30, 1, 30, 0),
        (JAN_23, 1, None, 1, 4001, 1, 4001, 0),
    ],
    "cohort_retention": [
        (JAN_22, 0, 3, 3, 1.0, 6030),
        (JAN_22, 12, 3, 1, 1 / 3, 4001),
        (FEB_22, 0, 1, 1, 1.0, 30),
    ],
    "shipping_lead_times": [
        (JAN_22, "Germany", 2, 3.5, 2, 5, 1),
        (JAN_22, "United States", 1, 5.0, 5, 5, 0),
        (JAN_22, None, 1, 1.0, 1, 1, 0),
        (JAN_23, "Germany", 1, 0.0, 0, 0, 0),
    ],
    "segment_sales_matrix": [
        ("VIP_customer", "20-29", "Mid-Range", 10_001, 2, 1, 1),
        ("new_customer", "50 and above", "Low-Performer", 60, 1, 3, 2),
    ],
    "margin_at_historic_cost": [
        (2022, "AA_BB", 1, 6000, 20, 5980),
        (2022, "CC_DD", 1, 30, 15, 15),
        (2022, None, 2, 22, None, None),
        (2023, "AA_BB", 1, 4001, 20, 3981),
    ],
    # The average price for 2022 is 3047 / 5, truncated to 609.
    "running_sales_yearly": [(JAN_22, 6067, 6067, 609), (JAN_23, 4001, 10_068, 2305)],
    "customer_snapshot_diff": [
        (2, "updated", "cst_firstname,cst_gndr"),
        (3, "deleted", None),
        (4, "inserted", None),
    ],
    "silver_categories": INPUT_TABLES["erp_px_cat_g1v2"],
    "profile_category_combinations": [
        ("Cycles", "City", "Yes", 2),
        (" Parts", "City", None, 2),
        (" Parts", "City", "", 1),
    ],
    "reconcile_customer_sources": [("K3", 1, 0, 0), ("K7", 0, 0, 2), (None, 0, 1, 0)],
}


@pytest.fixture(scope="module")
def business(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("business"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RANKINGS)
def test_ranking_matches_expected_order(spark, business, name):
    assert (
        collect_rows(get_all_queries()[name](spark, business))
        == EXPECTED_RANKINGS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_result_matches_expected_rows(spark, business, name):
    assert count_rows_by_value(
        get_all_queries()[name](spark, business)
    ) == count_rows_by_value(EXPECTED_RESULTS[name])
