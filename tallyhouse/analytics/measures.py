"""Top-level KPIs, computed over all fact rows, including undated and unmatched ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import int_avg
from tallyhouse.model.star import Star
from tallyhouse.operators.joins import flag_membership, union_all


def _aggregate_measures(df: DataFrame, **measures: Column) -> DataFrame:
    return df.agg(*(measure.alias(name) for name, measure in measures.items()))


def _listed(*measure_dfs: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames and union them into (measure_name, measure_value) rows."""
    return union_all(
        df.unpivot([], df.columns, "measure_name", "measure_value")
        for df in measure_dfs
    )


def total_sales(star: Star) -> DataFrame:
    """Return the total sales amount."""
    return _aggregate_measures(
        star.sales("sales_amount"), total_sales=F.sum("sales_amount")
    )


def total_quantity(star: Star) -> DataFrame:
    """Return the total units sold."""
    return _aggregate_measures(star.sales("quantity"), total_quantity=F.sum("quantity"))


def avg_price(star: Star) -> DataFrame:
    """Return the average price across fact rows, not weighted by quantity."""
    return _aggregate_measures(star.sales("price"), avg_price=int_avg("price"))


def total_orders(star: Star) -> DataFrame:
    """Count distinct orders."""
    return _aggregate_measures(
        star.lines, total_orders=F.count_distinct("order_number")
    )


def total_products(star: Star) -> DataFrame:
    """Count rows in the product dimension."""
    return _aggregate_measures(
        star.products.rows("product_id"), total_products=F.count("*")
    )


def total_customers(star: Star) -> DataFrame:
    """Count rows in the customer dimension."""
    return _aggregate_measures(
        star.customers.rows("customer_id"), total_customers=F.count("*")
    )


def _customer_counts(star: Star) -> DataFrame:
    join_key = star.customers.link
    customers = star.customers.rows(join_key)
    return _aggregate_measures(
        flag_membership(customers, join_key, star.lines.select(join_key), "ordered"),
        total_customers=F.count("*"),
        ordering_customers=F.count_if("ordered"),
    )


def ordering_customers(star: Star) -> DataFrame:
    """Count customer keys with at least one order line."""
    return _customer_counts(star).select("ordering_customers")


def entity_counts(star: Star) -> DataFrame:
    """Return the product, customer and ordering customer counts in a single row."""
    counts = total_products(star).unionByName(
        _customer_counts(star), allowMissingColumns=True
    )
    return _aggregate_measures(counts, **{name: F.max(name) for name in counts.columns})


def kpi_summary(star: Star) -> DataFrame:
    """Return the six KPIs as name/value rows, using a single scan of the fact table."""
    sales_measures = _aggregate_measures(
        star.sales("sales_amount", "quantity", "price", "order_number"),
        total_sales=F.sum("sales_amount"),
        total_quantity=F.sum("quantity"),
        avg_price=int_avg("price"),
        total_order=F.count_distinct("order_number"),
    )
    product_measures = _aggregate_measures(
        star.products.rows("product_name"),
        total_number_of_product=F.count("product_name"),
    )
    return _listed(sales_measures, product_measures, total_customers(star))
