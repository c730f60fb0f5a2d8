"""Single-measure breakdowns by attribute, sorted descending. Unmatched lines form the null group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import int_avg, format_percent
from tallyhouse.model.star import Star
from tallyhouse.sources.scratch import materialize_with_metric


def breakdown(df: DataFrame, *group_cols: str, **measure: Column) -> DataFrame:
    """Compute one named aggregate per group and sort descending, breaking ties by ``group_cols``."""
    [(name, agg_expr)] = measure.items()
    return (
        df.groupBy(*group_cols)
        .agg(agg_expr.alias(name))
        .orderBy(F.desc_nulls_last(name), *group_cols)
    )


def customers_by_country(star: Star) -> DataFrame:
    """Count customers per country."""
    return breakdown(
        star.customers.rows("country"), "country", total_customers=F.count("*")
    )


def customers_by_gender(star: Star) -> DataFrame:
    """Count customers per gender."""
    return breakdown(
        star.customers.rows("gender"), "gender", total_customers=F.count("*")
    )


def products_by_category(star: Star) -> DataFrame:
    """Count current products per category."""
    return breakdown(
        star.products.rows("category"), "category", total_product=F.count("*")
    )


def avg_cost_by_category(star: Star) -> DataFrame:
    """Return the average cost per category. Costs missing from the source count as 0."""
    return breakdown(
        star.products.rows("category", "cost"), "category", avg_cost=int_avg("cost")
    )


def revenue_by_product_attribute(star: Star, attribute: str) -> DataFrame:
    """Return revenue grouped by the given product dimension column."""
    product_revenue = star.per_product(attribute, revenue=F.sum("sales_amount"))
    return breakdown(product_revenue, attribute, total_revenue=F.sum("revenue"))


def revenue_by_category(star: Star) -> DataFrame:
    """Return revenue per category."""
    return revenue_by_product_attribute(star, "category")


def revenue_by_customer(star: Star) -> DataFrame:
    """Return revenue for each customer with at least one order line."""
    customer_cols = ("customer_key", "first_name", "last_name")
    customer_revenue = star.per_customer(*customer_cols, revenue=F.sum("sales_amount"))
    return breakdown(customer_revenue, *customer_cols, total_revenue=F.sum("revenue"))


def quantity_by_country(star: Star) -> DataFrame:
    """Return units sold per customer country."""
    customer_units = star.per_customer("country", units=F.sum("quantity"))
    return breakdown(customer_units, "country", total_quantity=F.sum("units"))


def category_share(star: Star) -> DataFrame:
    """Return each category's sales and percentage of total sales."""
    revenue = revenue_by_category(star).withColumnRenamed("total_revenue", "totalsales")
    category_sales, grand_total = materialize_with_metric(revenue, F.sum("totalsales"))
    share = format_percent(F.col("totalsales"), F.lit(grand_total).cast("bigint"))
    return category_sales.withColumn("percentage_of_totalsales", share).orderBy(
        F.desc_nulls_last("totalsales"), "category"
    )
