"""Hand-computed test cases that catch logic errors shared by a query and its reference SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tallyhouse.analytics import breakdowns, queries, reports, segments, trends
from tallyhouse.analytics.segments import Segmentation
from tallyhouse.model import silver
from tallyhouse.model.star import Star
from tallyhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEED_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import (
    count_rows_by_value,
    run_reference_sql,
    create_df,
    collect_rows,
    write_snapshot,
)

AS_OF = date(2024, 1, 1)


def customer(cst_id, gender=None):
    return (cst_id, f"K{cst_id}", "Ann", "Lee", "S", gender, date(2020, 1, 1))


def product(number, cost=1, category="AA-BB"):
    return (1, f"{category}-{number}", number, cost, "M", datetime(2019, 1, 1), None)


def make_sale(amount, order_date=20210101, cst_id=1, number="P1", order="O1"):
    return (
        order,
        number,
        cst_id,
        order_date,
        order_date,
        order_date,
        amount,
        1,
        amount,
    )


def build_star_schema(spark, **tables) -> Star:
    bronze = {
        name: create_df(spark, tables.get(name, []), name) for name in FEED_SCHEMAS
    }
    return Star.derived(silver.build_silver_tables(bronze, AS_OF), AS_OF)


def test_sales_and_price_repairs_use_original_values(spark):
    expected_by_input = {
        (20, 2, 10): (20, 10, False),
        (None, 2, 10): (20, 10, True),
        (-20, 2, 10): (20, 10, True),
        (27, 2, 10): (20, 10, True),
        (20, 2, -10): (20, 10, True),
        (21, 2, None): (21, 10, True),
        (30, 2, -10): (20, 15, True),
        (20, 2, 0): (0, 10, True),
        (20, 0, None): (20, None, False),
        (None, 2, -10): (20, None, True),
        (-21, 2, None): (None, -10, True),
        (None, 2, None): (None, None, False),
        (1, 2**31 - 1, -(2**31)): ((2**31 - 1) * 2**31, 0, True),
    }
    sales_df = create_df(
        spark,
        [("O", "P", 1, 0, 0, 0, *measures) for measures in expected_by_input],
        SALES,
    )
    repaired_df = silver.silver_sales(sales_df, "repaired").select(
        "sls_sales", "sls_price", "repaired"
    )
    assert collect_rows(repaired_df) == list(expected_by_input.values())


def test_customer_deduplication_keeps_entire_latest_record(spark):
    records = [
        (1, "old", "A", "A", "M", "M", date(2020, 1, 1)),
        (1, "new", " Bo ", None, " s ", "Female", date(2020, 2, 1)),
        (1, None, "Z", "Z", "M", "M", date(2020, 2, 1)),
        (1, "undated", "Z", "Z", "M", "M", None),
        (None, "no id", "Z", "Z", "M", "M", date(2021, 1, 1)),
    ]
    assert collect_rows(
        silver.silver_customers(create_df(spark, records, CUSTOMERS))
    ) == [(1, "new", "Bo", None, "Single", "n/a", date(2020, 2, 1))]


def test_product_version_ends_day_before_next_version_starts(spark):
    product_key = "AB-CD-EF-1234-G"
    source_end_date = datetime(2000, 1, 1)
    versions = [
        (3, product_key, "x", None, " r", datetime(2012, 7, 1, 9), source_end_date),
        (1, product_key, "x", -5, "?", datetime(2011, 7, 1), source_end_date),
        (2, product_key, "x", 5, "T", datetime(2012, 7, 1), None),
    ]
    assert collect_rows(
        silver.silver_products(create_df(spark, versions, PRODUCTS)).orderBy("prd_id")
    ) == [
        (1, "AB_CD", "EF-1234-G", "x", -5, "n/a", date(2011, 7, 1), date(2012, 6, 30)),
        (
            2,
            "AB_CD",
            "EF-1234-G",
            "x",
            5,
            "Touring",
            date(2012, 7, 1),
            date(2012, 6, 30),
        ),
        (3, "AB_CD", "EF-1234-G", "x", 0, "Road", date(2012, 7, 1), None),
    ]


def test_erp_keys_and_values_are_normalized(spark):
    demographics = [
        ("nasX1", AS_OF, " f "),
        ("XNAS1", date(2024, 1, 2), "male"),
        ("NASNAS1", None, None),
    ]
    assert collect_rows(
        silver.silver_demographics(create_df(spark, demographics, DEMOGRAPHICS), AS_OF)
    ) == [
        ("X1", AS_OF, "Female"),
        ("XNAS1", None, "Male"),
        ("NAS1", None, "n/a"),
    ]
    locations = [("K-1-2", "de"), ("k3 ", " USA"), (None, "  "), ("-", " France")]
    assert collect_rows(
        silver.silver_locations(create_df(spark, locations, LOCATIONS))
    ) == [
        ("K12", "Germany"),
        ("k3 ", "United States"),
        (None, "n/a"),
        ("", "France"),
    ]


def test_gender_falls_back_to_erp_only_when_missing_in_crm(spark):
    star = build_star_schema(
        spark,
        crm_cust_info=[customer(1, "M"), customer(2), customer(3)],
        erp_cust_az12=[("NASK1", None, "F"), ("k2 ", None, "F")],
    )
    genders = dict(collect_rows(star.customers.rows("customer_key", "gender")))
    assert genders == {1: "Male", 2: "Female", 3: "n/a"}


def test_product_number_in_two_categories_fans_out_sales(spark):
    star = build_star_schema(
        spark,
        crm_prd_info=[product("P1"), product("P1", category="CC-DD")],
        crm_sales_details=[make_sale(10), make_sale(5, number="unknown")],
    )
    assert count_rows_by_value(
        star.sales("product_key", "sales_amount")
    ) == count_rows_by_value([(1, 10), (2, 10), (None, 5)])
    assert count_rows_by_value(star.sales("sales_amount")) == count_rows_by_value(
        [(10,), (10,), (5,)]
    )


def test_customer_report_boundary_values(spark):
    star = build_star_schema(
        spark,
        crm_cust_info=[customer(1), customer(2), customer(3)],
        erp_cust_az12=[
            ("K1", date(2004, 12, 31), None),
            ("K2", date(2005, 1, 1), None),
        ],
        crm_sales_details=[
            *(make_sale(2500, 20200131, 1), make_sale(2500, 20210101, 1, order="O2")),
            *(make_sale(2500, 20200131, 2), make_sale(2501, 20210101, 2, order="O2")),
            make_sale(90, 20231231, 3),
            make_sale(1000, 0, 3),
            make_sale(7, 20231231, 99, order=None),
        ],
    )
    report_df = reports.report_customers(star).select(
        "customer_number",
        "customer_name",
        "age_group",
        "customer_segment",
        "recency",
        "avg_order_value",
        "avg_monthly_spend",
    )
    assert set(collect_rows(report_df)) == {
        ("K1", "Ann Lee", "20-29", "Regular_customer", 36, 2500, 416),
        ("K2", "Ann Lee", "under 20", "VIP_customer", 36, 2500, 416),
        ("K3", "Ann Lee", "50 and above", "new_customer", 1, 90, 0),
        (None, " ", "50 and above", "new_customer", 1, None, 0),
    }
    low_threshold_df = segments.customer_segments(
        star, Segmentation(loyal_months=0, vip_spending=1000)
    )
    assert collect_rows(low_threshold_df) == [
        ("VIP_customer", 3),
        ("Regular_customer", 0),
    ]


def test_product_segment_boundary_values(spark):
    sales = {"A": 9999, "B": 10_000, "C": 50_000, "D": 50_001}
    costs = {"A": 99, "B": 100, "C": 500, "D": 501, "E": 1000, "F": 1001}
    star = build_star_schema(
        spark,
        crm_prd_info=[product(number, cost) for number, cost in costs.items()],
        crm_sales_details=[
            make_sale(amount, number=number) for number, amount in sales.items()
        ],
    )
    report_df = reports.report_products(star).select(
        "avg_monthly_revenue", "product_segment"
    )
    assert dict(collect_rows(report_df)) == {
        9999: "Low-Performer",
        10_000: "Mid-Range",
        50_000: "Mid-Range",
        50_001: "High-Performer",
    }
    cost_range_counts = dict(collect_rows(segments.product_cost_segments(star)))
    assert cost_range_counts == {
        "Below 100": 1,
        "100-500": 2,
        "500-1000": 2,
        "above 1000": 1,
    }


def test_product_yoy_compares_with_previous_year_that_has_sales(spark):
    sales = [make_sale(10, 20100601), make_sale(11, 20120601)]
    star = build_star_schema(
        spark, crm_prd_info=[product("P1")], crm_sales_details=sales
    )
    assert collect_rows(trends.product_yoy(star)) == [
        (2010, "P1", 10, 10, 0, "avgPrice", None, None, "No change"),
        (2012, "P1", 11, 10, 1, "above avg", 10, 1, "increasing"),
    ]


def test_margin_at_historic_cost_handles_daily_cost_changes(spark, tmp_path):
    days = [datetime(2021, 11, 1) + timedelta(days=n) for n in range(120)]
    versions = [
        (n, "AA-BB-P1", "x", n, "M", day, None) for n, day in enumerate(days[10:100])
    ]
    sales = [
        make_sale(amount, int(f"{day:%Y%m%d}"), number=number)
        for day in days
        for amount in (500, 500, None)
        for number in ("P1", "P2")
    ]
    snapshot_dir = write_snapshot(
        tmp_path, crm_prd_info=[*versions, product("P2")], **{SALES: sales}
    )
    margins_df = queries.margin_at_historic_cost(spark, snapshot_dir)
    assert count_rows_by_value(margins_df) == count_rows_by_value(
        run_reference_sql("margin_at_historic_cost", snapshot_dir)
    )


def test_category_share_includes_unmatched_sales(spark):
    star = build_star_schema(
        spark,
        crm_prd_info=[product("P1")],
        erp_px_cat_g1v2=[("aa_bb ", "Cycles", "City", "Yes")],
        crm_sales_details=[make_sale(799), make_sale(1, number="unknown")],
    )
    shares = collect_rows(breakdowns.category_share(star))
    assert shares == [("Cycles", 799, "99.88%"), (None, 1, "0.13%")]
