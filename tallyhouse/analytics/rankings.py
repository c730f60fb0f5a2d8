"""Top-N and bottom-N rankings. Ties are broken by ascending name or key for deterministic results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.breakdowns import (
    revenue_by_customer,
    revenue_by_product_attribute,
)
from tallyhouse.model.star import Star
from tallyhouse.operators.ordering import running_share


def top_products(star: Star, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by revenue. Size variants of a model share one name."""
    return revenue_by_product_attribute(star, "product_name").limit(n)


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    """Return the bottom ``n`` product names by revenue, excluding products with no sales."""
    revenue = revenue_by_product_attribute(star, "product_name")
    return revenue.orderBy("total_revenue", "product_name").limit(n)


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue."""
    return revenue_by_customer(star).limit(n)


def fewest_order_customers(star: Star, n: int = 3) -> DataFrame:
    """Return the ``n`` ordering customers with the fewest distinct orders.

    Unmatched lines are ranked together as a single null customer.
    """
    order_count = F.count_distinct("order_number")
    customer_cols = ("customer_key", "first_name", "last_name")
    matched = (
        star.per_customer(*customer_cols, total_order=order_count)
        .where("matched")
        .select(*customer_cols, "total_order")
    )
    unmatched = (
        star.lines_with_matches(customers=star.customers)
        .where(F.col("customers") == 0)
        .groupBy("customers")
        .agg(order_count.alias("total_order"))
        .select("total_order")
    )
    all_customers = matched.unionByName(unmatched, allowMissingColumns=True)
    return all_customers.orderBy("total_order", "customer_key").limit(n)


def customer_revenue_concentration(star: Star) -> DataFrame:
    """Rank customers with positive revenue and compute the cumulative revenue share at each rank."""
    revenue = (
        star.per_customer("customer_key", total_revenue=F.sum("sales_amount"))
        .where(F.col("matched") & (F.col("total_revenue") > 0))
        .select("customer_key", "total_revenue")
    )
    ranked = running_share(
        revenue, [F.desc("total_revenue"), "customer_key"], "total_revenue"
    )
    return ranked.withColumnsRenamed(
        {"rank": "revenue_rank", "running_total": "running_revenue"}
    )
