"""Entry points that run each analysis directly on the raw tables in a snapshot folder.

Each call derives the parts of the star schema it needs. To run many analyses, publish the gold layer
once and pass ``Star.stored`` to the underlying functions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    breakdowns,
    estimates,
    exploration,
    measures,
    operations,
    rankings,
    reports,
    segments,
    trends,
)
from tallyhouse.model.star import read_silver, read_star
from tallyhouse.sources.schemas import PRODUCTS, SALES
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.snapshot import DEFAULT_AS_OF, read_table
from tallyhouse.sources.stored import VersionedTable


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct customer countries."""
    return exploration.distinct_countries(read_star(spark, folder))


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """List current products by category, subcategory and name."""
    return exploration.product_hierarchy(read_star(spark, folder))


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last order dates and the number of year boundaries between them."""
    return exploration.order_date_range(read_star(spark, folder))


def customer_age_range(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the birth dates and ages of the oldest and youngest customers."""
    return exploration.customer_age_range(read_star(spark, folder, as_of))


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total sales amount."""
    return measures.total_sales(read_star(spark, folder))


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total units sold."""
    return measures.total_quantity(read_star(spark, folder))


def avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average price across order lines."""
    return measures.avg_price(read_star(spark, folder))


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders."""
    return measures.total_orders(read_star(spark, folder))


def total_products(spark: SparkSession, folder: str) -> DataFrame:
    """Count current products."""
    return measures.total_products(read_star(spark, folder))


def total_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers."""
    return measures.total_customers(read_star(spark, folder))


def ordering_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers who have placed an order."""
    return measures.ordering_customers(read_star(spark, folder))


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product, customer and ordering customer counts in a single row."""
    return measures.entity_counts(read_star(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six top-level KPIs as name/value rows."""
    return measures.kpi_summary(read_star(spark, folder))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per country."""
    return breakdowns.customers_by_country(read_star(spark, folder))


def customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per gender, after reconciling the CRM and ERP values."""
    return breakdowns.customers_by_gender(read_star(spark, folder))


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count current products per category."""
    return breakdowns.products_by_category(read_star(spark, folder))


def avg_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average cost of current products per category."""
    return breakdowns.avg_cost_by_category(read_star(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per product category."""
    return breakdowns.revenue_by_category(read_star(spark, folder))


def revenue_by_customer(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return revenue for each customer with at least one order line."""
    return breakdowns.revenue_by_customer(read_star(spark, folder, as_of))


def quantity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold per customer country."""
    return breakdowns.quantity_by_country(read_star(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's percentage of total sales."""
    return breakdowns.category_share(read_star(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five product names by revenue."""
    return rankings.top_products(read_star(spark, folder))


def bottom_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bottom five product names by revenue, excluding products with no sales."""
    return rankings.bottom_products(read_star(spark, folder))


def top_customers(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top ten customers by revenue."""
    return rankings.top_customers(read_star(spark, folder, as_of))


def fewest_order_customers(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the three ordering customers with the fewest orders."""
    return rankings.fewest_order_customers(read_star(spark, folder, as_of))


def customer_revenue_concentration(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank customers by revenue and compute the cumulative revenue share."""
    return rankings.customer_revenue_concentration(read_star(spark, folder, as_of))


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, distinct customers and units per year."""
    return trends.sales_by_year(read_star(spark, folder))


def sales_by_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, distinct customers and units per calendar month across all years."""
    return trends.sales_by_month_of_year(read_star(spark, folder))


def sales_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, distinct customers and units per year and month."""
    return trends.sales_by_year_month(read_star(spark, folder))


def running_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales with a running total."""
    return trends.running_sales_monthly(read_star(spark, folder))


def running_sales_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly sales with a running total and a cumulative average price."""
    return trends.running_sales_yearly(read_star(spark, folder))


def product_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's yearly sales with its average and its previous year with sales."""
    return trends.product_yoy(read_star(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention for each first-order-month cohort."""
    return trends.cohort_retention(read_star(spark, folder))


def product_cost_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Count current products per cost range."""
    return segments.product_cost_segments(read_star(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Count VIP, regular and new customers."""
    return segments.customer_segments(read_star(spark, folder, dense_keys=False))


def segment_sales_matrix(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate sales by customer segment, age group and product segment."""
    return segments.segment_sales_matrix(
        read_star(spark, folder, as_of, dense_keys=False)
    )


def report_customers(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the customer report, with one row per customer with dated sales."""
    return reports.report_customers(read_star(spark, folder, as_of, dense_keys=False))


def report_products(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the product report, with one row per product with dated sales."""
    return reports.report_products(read_star(spark, folder, as_of))


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order-to-ship lead times in days per month and country."""
    return operations.shipping_lead_times(read_star(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of sales KPIs by year, country and category, including all subtotals."""
    return operations.sales_cube(read_star(spark, folder, dense_keys=False))


def margin_at_historic_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly margin per category code, using the cost as of each line's order date."""
    silver = read_silver(spark, folder)
    return operations.margin_at_historic_cost(silver[SALES], silver[PRODUCTS])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return operations.products_bought_together(read_table(spark, folder, SALES))


def approx_distinct_by_period(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write monthly sketches to ``location`` and estimate distinct customers and orders per period."""
    sketch_table = VersionedTable(
        spark, location or create_scratch_folder(spark, "sketches")
    )
    sketch_table.replace(estimates.monthly_sketches(read_star(spark, folder)))
    return estimates.distinct_by_period(sketch_table.read())


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 order value per year."""
    return estimates.order_value_percentiles(read_star(spark, folder))


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot customer and product keys in the raw sales feed, with estimated line counts."""
    return estimates.frequent_keys(read_table(spark, folder, SALES))
