"""Approximate aggregations using fixed-size sketches, where exact results need a full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.text import match_key
from tallyhouse.model.star import Star

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000
_ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, the frequent-items sketch's error is below 0.1% of the line count.
_MAX_ITEMS_TRACKED = 3000

# Per-partition sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def monthly_sketches(star: Star) -> DataFrame:
    """Return the line count and mergeable HLL sketches of customers and orders for each month.

    Order sketches are built without shuffling the lines. Customers are pre-aggregated by month
    before the dimension join.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)

    dated_star = star.dated()
    month = month_start("order_date").alias("order_month")
    return (
        dated_star.per_customer("customer_key", by=[month], lines=F.count("*"))
        .groupBy("order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            build_hll_sketch("customer_key").alias("customers"),
        )
        .join(
            dated_star.lines.groupBy(month).agg(
                build_hll_sketch("order_number").alias("orders")
            ),
            "order_month",
        )
    )


def distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders by month, year and overall from ``monthly_sketches``."""
    periods = F.array(
        F.date_format("order_month", "yyyy-MM"),
        F.date_format("order_month", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def order_value_percentiles(star: Star) -> DataFrame:
    """Estimate p50, p90 and p99 order value, grouped by the year of each order's earliest line."""
    orders = (
        star.dated()
        .sales("order_number", "order_date", "sales_amount")
        .groupBy("order_number")
        .agg(
            F.sum("sales_amount").alias("value"),
            F.year(F.min("order_date")).alias("order_year"),
        )
        .dropna()
    )
    quantiles = list(_ORDER_VALUE_QUANTILES.values())
    estimates = F.percentile_approx("value", quantiles, _PERCENTILE_ACCURACY)
    return orders.groupBy("order_year").agg(
        F.count("*").alias("order_count"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(_ORDER_VALUE_QUANTILES)
        ),
    )


def frequent_keys(lines: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find customer ids and product numbers on an estimated ``min_share`` or more of raw order lines.

    These hot keys cause join skew. Detection takes a single pass and shuffles only sketches.
    """
    keys = lines.select(
        F.col("sls_cust_id").cast("string"),
        match_key("sls_prd_key").alias("sls_prd_key"),
    )
    max_items_tracked = F.lit(_MAX_ITEMS_TRACKED)
    sketches = (
        keys.unpivot([], keys.columns, "column_name", "key_value")
        .dropna()
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "key_value", max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("lines"),
        )
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("lines").alias("total_lines"),
        )
    )
    # At most 1 / min_share keys can reach the threshold; double that to allow for estimation error.
    top_k = F.lit(min(math.ceil(2 / min_share), _MAX_ITEMS_TRACKED))
    return (
        sketches.withColumn(
            "top", F.explode(F.call_function("approx_top_k_estimate", "sketch", top_k))
        )
        .select(
            "column_name",
            F.col("top.item").alias("key_value"),
            F.col("top.count").alias("approx_lines"),
            "total_lines",
        )
        .where(F.col("approx_lines") >= F.col("total_lines") * min_share)
    )
