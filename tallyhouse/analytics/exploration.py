"""Exploratory queries for distinct dimension values and date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_diff
from tallyhouse.model.star import Star


def distinct_countries(star: Star) -> DataFrame:
    """Return distinct customer countries.

    Null (no location record) and 'n/a' (a location without a country) are separate values.
    """
    return star.customers.rows("country").distinct()


def product_hierarchy(star: Star) -> DataFrame:
    """Return the distinct combinations of category, subcategory and product name, sorted."""
    levels = ("category", "subcategory", "product_name")
    return star.products.rows(*levels).distinct().orderBy(*levels)


def order_date_range(star: Star) -> DataFrame:
    """Return the first and last order dates and the number of year boundaries between them."""
    first_date = F.min("order_date")
    last_date = F.max("order_date")
    return star.lines.agg(
        first_date.alias("first_order_date"),
        last_date.alias("last_order_date"),
        year_diff(first_date, last_date).alias("year_sales_available"),
    )


def customer_age_range(star: Star) -> DataFrame:
    """Return the birth dates and ages of the oldest and youngest customers."""
    min_birth_date = F.min("birth_date")
    max_birth_date = F.max("birth_date")
    as_of = F.lit(star.as_of)
    return star.customers.rows("birth_date").agg(
        min_birth_date.alias("oldest_birth_date"),
        year_diff(min_birth_date, as_of).alias("oldest_age"),
        max_birth_date.alias("youngest_birth_date"),
        year_diff(max_birth_date, as_of).alias("youngest_age"),
    )
