"""Operational metrics: margins, shipping lead times, market basket analysis and a sales cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.text import match_key
from tallyhouse.model.star import Star
from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.cleanse import dedup_latest
from tallyhouse.operators.cube import exact_cube
from tallyhouse.operators.joins import join_as_of, join_null_safe
from tallyhouse.sources.scratch import materialize

# Products with more versions than this have their lines pre-aggregated by day before the as-of
# join, which bounds the number of versions any single line is compared with.
_LONG_HISTORY_THRESHOLD = 50


def _effective_cost_versions(products: DataFrame) -> DataFrame:
    """Deduplicate product versions to one effective version per product number and start date.

    Silver validity periods are contiguous. So among versions valid for at least one day, the latest
    to start on or before a given date is still in effect on that date.
    """
    start = F.col("prd_start_dt")
    end = F.col("prd_end_dt")
    versions = products.where(end.isNull() | (end >= start)).withColumns(
        {"product": match_key("prd_key"), "day": start}
    )
    deduped = dedup_latest(
        versions, ["product", "day"], ["prd_id", "prd_cost", "cat_id"]
    )
    return deduped.select(
        "product", "day", "prd_cost", F.upper("cat_id").alias("category_id")
    )


def margin_at_historic_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute yearly margin per category code, using the cost as of each line's order date.

    Expects silver sales and products. Lines with no effective version form the null category.
    """
    cost_versions = materialize(_effective_cost_versions(products))
    amount = F.col("sls_sales")
    units = F.col("sls_quantity").cast("bigint")
    measures = {
        "lines": F.lit(1),
        "amount": amount,
        "units": units,
        # A line contributes to margin only if both its amount and its quantity are non-null.
        "margin_amount": F.when(units.isNotNull(), amount),
        "margin_units": F.when(amount.isNotNull(), units),
    }
    lines = sales.dropna(subset="sls_order_dt").select(
        match_key("sls_prd_key").alias("product"),
        F.col("sls_order_dt").alias("day"),
        *(measure.alias(name) for name, measure in measures.items()),
    )

    long_histories = (
        cost_versions.groupBy("product")
        .count()
        .where(F.col("count") > _LONG_HISTORY_THRESHOLD)
    )
    if not long_histories.isEmpty():
        long_histories = materialize(long_histories)
        daily_totals = (
            join_null_safe(lines, long_histories, ["product"], "semi")
            .groupBy("product", "day")
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        lines = join_null_safe(lines, long_histories, ["product"], "anti").unionByName(
            daily_totals
        )

    cost = F.col("prd_cost")
    return (
        join_as_of(lines, cost_versions, "product", "day")
        .groupBy(F.year("day").alias("order_year"), "category_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("total_sales"),
            F.sum(F.col("units") * cost).alias("total_cost"),
            F.sum(F.col("margin_amount") - F.col("margin_units") * cost).alias(
                "total_margin"
            ),
        )
    )


def shipping_lead_times(star: Star) -> DataFrame:
    """Compute order-to-ship lead times and late shipment counts per month and country.

    Percentiles are exact. They are computed from a histogram of lead times in whole days, which
    avoids collecting or sorting each group's lines.
    """
    shipping_date = F.col("shipping_date")
    group_cols = ("order_month", "country")
    histogram = (
        star.where(shipping_date >= F.col("order_date"))
        .sales("order_date", "shipping_date", "due_date", "country")
        .withColumn("order_month", month_start("order_date"))
        .groupBy(*group_cols, F.datediff(shipping_date, "order_date").alias("days"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(shipping_date > F.col("due_date")).alias("late"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "lines_so_far": F.sum("lines").over(group_window.orderBy("days")),
            "all_lines": F.sum("lines").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("lines_so_far") * 100 >= F.col("all_lines") * percent
        return F.min(F.when(reaches_percentile, F.col("days")))

    return cumulative.groupBy(*group_cols).agg(
        F.sum("lines").alias("line_count"),
        (F.sum(F.col("lines") * F.col("days")) / F.sum("lines")).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.sum("late").alias("shipped_after_due"),
    )


def sales_cube(star: Star) -> DataFrame:
    """Build a cube of sales KPIs by year, country and category, including all subtotals.

    ``rolled_up`` is a grouping ID bitmask that distinguishes subtotals from nulls in the data: 4
    for all years, 2 for all countries and 1 for all categories.
    """
    sums = {"total_sales": "sales_amount", "total_quantity": "quantity"}
    distinct_counts = {
        "total_orders": "order_number",
        "total_customers": "customer_key",
    }
    lines = (
        star.dated()
        .sales(
            "order_date",
            "country",
            "category",
            *sums.values(),
            *distinct_counts.values(),
        )
        .withColumn("order_year", F.year("order_date"))
        .drop("order_date")
    )
    return exact_cube(
        lines,
        ["order_year", "country", "category"],
        sums,
        distinct_counts,
        level="rolled_up",
    )


def products_bought_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product number pairs that co-occur in at least ``min_orders`` orders, with their lift.

    Takes raw or silver order lines, so products missing from the catalogue are included.
    """
    pairs = find_frequent_pairs(
        lines.select("sls_ord_num", match_key("sls_prd_key")), min_orders
    )
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
