"""Sales time series. Undated lines are excluded, and periods without sales are not gap-filled.

Window functions run over one row per period, so window size is bounded by the number of periods
rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, month_diff
from tallyhouse.functions.labels import label_by_sign
from tallyhouse.functions.numbers import int_avg
from tallyhouse.model.star import Star


def sales_by_period(star: Star, period_name: str, period_expr: Column) -> DataFrame:
    """Return sales, distinct customers and units, grouped by an expression on ``order_date``."""
    customer_totals = star.dated().per_customer(
        by=[period_expr.alias(period_name)],
        sales=F.sum("sales_amount"),
        units=F.sum("quantity"),
    )
    return (
        customer_totals.groupBy(period_name)
        .agg(
            F.sum("sales").alias("total_sales"),
            F.count_if("matched").alias("total_customers"),
            F.sum("units").alias("total_quantity"),
        )
        .orderBy(period_name)
    )


def sales_by_year(star: Star) -> DataFrame:
    """Return sales, customers and units per year."""
    return sales_by_period(star, "order_year", F.year("order_date"))


def sales_by_month_of_year(star: Star) -> DataFrame:
    """Return sales, customers and units per calendar month across all years, to show seasonality."""
    return sales_by_period(star, "order_month", F.month("order_date"))


def sales_by_year_month(star: Star) -> DataFrame:
    """Return sales, customers and units per month, sorted lexicographically by labels like '2021-Sep'."""
    monthly_sales = sales_by_period(star, "order_date", month_start("order_date"))
    labelled = monthly_sales.withColumn(
        "order_date", F.date_format("order_date", "yyyy-MMM")
    )
    return labelled.orderBy("order_date")


def _cumulative_window() -> WindowSpec:
    return Window.orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def running_sales(star: Star, granularity: str) -> DataFrame:
    """Return sales per 'week', 'month', 'quarter' or 'year', with cumulative metrics.

    ``moving_avg_price`` is the unweighted cumulative average of the per-period average prices.
    """
    period_sales = (
        star.dated()
        .sales("order_date", "sales_amount", "price")
        .groupBy(F.trunc("order_date", granularity).alias("order_date"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            int_avg("price").alias("avg_price"),
        )
    )
    return period_sales.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(_cumulative_window()).alias("running_total_sale"),
        int_avg("avg_price", over=_cumulative_window()).alias("moving_avg_price"),
    ).orderBy("order_date")


def running_sales_monthly(star: Star) -> DataFrame:
    """Return monthly sales with a running total that never resets."""
    return running_sales(star, "month").drop("moving_avg_price")


def running_sales_yearly(star: Star) -> DataFrame:
    """Return yearly sales with a running total and the cumulative average of yearly average prices."""
    return running_sales(star, "year")


def product_yoy(star: Star) -> DataFrame:
    """Compare each product name's yearly sales with its average and its previous year with sales."""
    yearly_sales = (
        star.dated()
        .per_product(
            "product_name",
            by=[F.year("order_date").alias("order_year")],
            sales=F.sum("sales_amount"),
        )
        .groupBy("order_year", "product_name")
        .agg(F.sum("sales").alias("current_sales"))
    )
    product_window = Window.partitionBy("product_name")
    with_baselines = yearly_sales.withColumns(
        {
            "avg_sales": int_avg("current_sales", over=product_window),
            "previous_year_sales": F.lag("current_sales").over(
                product_window.orderBy("order_year")
            ),
        }
    )
    diff_from_avg = F.col("current_sales") - F.col("avg_sales")
    yoy_diff = F.col("current_sales") - F.col("previous_year_sales")
    return with_baselines.select(
        *yearly_sales.columns,
        "avg_sales",
        diff_from_avg.alias("diff_avg"),
        label_by_sign(diff_from_avg, "above avg", "below avg", "avgPrice").alias(
            "avg_change"
        ),
        "previous_year_sales",
        yoy_diff.alias("diff_py_year_sales"),
        label_by_sign(yoy_diff, "increasing", "decreasing", "No change").alias(
            "year_sale_change"
        ),
    ).orderBy("product_name", "order_year")


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly active customers, retention and sales for each first-order-month cohort."""
    cohort_activity = (
        star.dated()
        .per_customer(
            by=[month_start("order_date").alias("month")], sales=F.sum("sales_amount")
        )
        .where("matched")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(star.customers.link))
        )
        .groupBy(
            "cohort_month", month_diff("cohort_month", "month").alias("months_since")
        )
        .agg(
            F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
        )
    )
    # Every customer is active in their cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_sales",
    )
