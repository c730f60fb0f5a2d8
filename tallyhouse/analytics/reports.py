"""Customer and product reports, with one row per customer or product with dated sales.

The fact table is aggregated by key before it is joined to the wide dimension rows. Unmatched lines
are grouped into one row with null attributes, so each report reconciles to total dated sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.segments import (
    DEFAULT_SEGMENTATION,
    Segmentation,
    lifespan_months,
)
from tallyhouse.functions.dates import month_diff, year_diff
from tallyhouse.functions.numbers import int_div, mean_ratio
from tallyhouse.functions.text import full_name
from tallyhouse.model.star import Dimension, Star
from tallyhouse.operators.skew import flag_distinct_values


def _aggregate_activity(
    star: Star, dimension: Dimension, **distinct_counts: str
) -> DataFrame:
    """Aggregate the metrics for both reports per ``dimension`` key. Spark prunes the unused ones.

    ``distinct_counts`` maps each output name to the column whose distinct values are counted.
    """
    key = dimension.spec.key
    distinct_cols = list(distinct_counts.values())
    columns = dict.fromkeys(
        [dimension.link, key, *distinct_cols, "order_date", "quantity", "sales_amount"]
    )
    return (
        flag_distinct_values(
            star.dated().sales(*columns),
            key,
            distinct_cols,
            star.hot_keys,
            dimension.link,
        )
        .groupBy(key)
        .agg(
            *(
                F.count_if(column).alias(name)
                for name, column in distinct_counts.items()
            ),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            mean_ratio("sales_amount", "quantity", places=1).alias("avg_selling_price"),
            F.max("order_date").alias("latest"),
            month_diff(F.max("order_date"), F.lit(star.as_of)).alias("recency"),
            lifespan_months().alias("lifespan"),
        )
    )


def report_customers(
    star: Star, segments: Segmentation = DEFAULT_SEGMENTATION
) -> DataFrame:
    """Return each customer's age group, segment, totals, recency, lifespan and average spend."""
    activity = _aggregate_activity(
        star, star.customers, total_orders="order_number", total_products="product_key"
    )
    customers = star.customers.rows(
        "customer_key", "customer_number", "first_name", "last_name", "birth_date"
    )
    sales = F.col("total_sales")
    lifespan = F.col("lifespan")
    age = year_diff("birth_date", F.lit(star.as_of))
    return activity.join(customers, "customer_key", "left").select(
        "customer_number",
        full_name("first_name", "last_name").alias("customer_name"),
        age.alias("age"),
        segments.age_group(age).alias("age_group"),
        segments.customer_segment(lifespan, sales).alias("customer_segment"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        F.col("latest").alias("last_order"),
        "recency",
        lifespan.alias("life_span_month"),
        F.when(sales == 0, 0)
        .otherwise(int_div(sales, "total_orders"))
        .alias("avg_order_value"),
        F.when(lifespan == 0, 0)
        .otherwise(int_div(sales, lifespan))
        .alias("avg_monthly_spend"),
    )


def report_products(
    star: Star, segments: Segmentation = DEFAULT_SEGMENTATION
) -> DataFrame:
    """Return each product's segment, totals, recency, lifespan, and average price and revenue."""
    activity = _aggregate_activity(
        star, star.products, total_orders="order_number", total_customers="customer_key"
    )
    products = star.products.rows(
        "product_key", "product_name", "category", "subcategory", "cost"
    )
    sales = F.col("total_sales")
    orders = F.col("total_orders")
    return activity.join(products, "product_key", "left").select(
        *products.columns,
        F.col("latest").alias("last_sale_date"),
        F.col("recency").alias("recency_in_months"),
        segments.product_segment(sales).alias("product_segment"),
        "lifespan",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        "avg_selling_price",
        F.when(orders == 0, 0)
        .otherwise(int_div(sales, orders))
        .alias("avg_order_revenue"),
        int_div(sales, F.greatest("lifespan", F.lit(1))).alias("avg_monthly_revenue"),
    )
