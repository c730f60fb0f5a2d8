"""Queries that derive silver and gold tables from the raw tables in a snapshot folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import silver
from tallyhouse.model.star import read_star
from tallyhouse.operators.modeling import diff_snapshots
from tallyhouse.sources import schemas
from tallyhouse.sources.snapshot import DEFAULT_AS_OF, read_table


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest CRM record for each customer, with names trimmed and codes mapped to labels."""
    return silver.silver_customers(read_table(spark, folder, schemas.CUSTOMERS))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return all product versions with split keys, default costs, line labels and rebuilt validity."""
    return silver.silver_products(read_table(spark, folder, schemas.PRODUCTS))


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order lines with parsed dates and repaired amounts and prices."""
    return silver.silver_sales(read_table(spark, folder, schemas.SALES))


def silver_demographics(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return ERP birth dates and genders, keyed by CRM customer number."""
    return silver.silver_demographics(
        read_table(spark, folder, schemas.DEMOGRAPHICS), as_of
    )


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return standardized ERP countries, keyed by CRM customer number."""
    return silver.silver_locations(read_table(spark, folder, schemas.LOCATIONS))


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ERP product categories, which pass through to the silver layer unchanged."""
    return silver.silver_categories(read_table(spark, folder, schemas.CATEGORIES))


def dim_customers(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the customer dimension: CRM customers enriched from the ERP, with dense surrogate keys."""
    return read_star(spark, folder, as_of).customers.rows()


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension: current versions with categories and dense surrogate keys."""
    return read_star(spark, folder).products.rows()


def fact_sales(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the sales fact table: cleansed order lines with the surrogate keys of both dimensions."""
    return read_star(spark, folder, as_of).sales()


def customer_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers that the next export would add, remove or change, after cleansing."""
    old_df, new_df = (
        silver.silver_customers(read_table(spark, folder, table_name))
        for table_name in (schemas.CUSTOMERS, schemas.NEXT_CUSTOMER_EXPORT)
    )
    return diff_snapshots(old_df, new_df, "cst_id")
