"""Run individual cleansing and modelling steps on a snapshot to inspect each one in isolation."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import silver
from tallyhouse.model.gold import join_demographics
from tallyhouse.model.star import read_silver
from tallyhouse.operators import cleanse, modeling
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)
from tallyhouse.sources.snapshot import DEFAULT_AS_OF, read_table


def dedup_latest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the latest raw record for each customer id."""
    customers_df = read_table(spark, snapshot_dir, CUSTOMERS)
    return cleanse.dedup_latest(
        customers_df, ["cst_id"], silver.CUSTOMER_RECENCY_COLUMNS
    )


def trim_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return customer records with trimmed names."""
    return cleanse.trim_columns(
        read_table(spark, snapshot_dir, CUSTOMERS), silver.CUSTOMER_NAME_COLUMNS
    )


def map_codes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return product versions with product line codes mapped to labels."""
    return cleanse.map_codes(
        read_table(spark, snapshot_dir, PRODUCTS), "prd_line", silver.PRODUCT_LINES
    )


def standardize_values(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return locations with standardized country names."""
    return silver.standardize_country(read_table(spark, snapshot_dir, LOCATIONS))


def split_composite_key(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return product versions with the category id and product number extracted from the key."""
    parts = {"cat_id": silver.CATEGORY_ID, "product_number": silver.PRODUCT_NUMBER}
    return cleanse.split_composite_key(
        read_table(spark, snapshot_dir, PRODUCTS), "prd_key", parts
    )


def fill_missing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return product versions with null costs replaced by 0."""
    return cleanse.fill_missing(
        read_table(spark, snapshot_dir, PRODUCTS), silver.PRODUCT_DEFAULTS
    )


def derive_validity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return product versions with contiguous, non-overlapping validity periods."""
    return silver.rebuild_product_validity(read_table(spark, snapshot_dir, PRODUCTS))


def parse_int_dates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return order lines with yyyyMMdd integers parsed as dates."""
    return cleanse.parse_int_dates(
        read_table(spark, snapshot_dir, SALES), SALES_DATE_COLUMNS
    )


def repair_measures(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return parsed order lines with repaired amounts and prices, plus a ``repaired`` flag."""
    return cleanse.repair_measures(
        parse_int_dates(spark, snapshot_dir), *SALES_MEASURE_COLUMNS, "repaired"
    )


def strip_prefix(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return demographics with the ERP prefix stripped from customer numbers."""
    demographics_df = read_table(spark, snapshot_dir, DEMOGRAPHICS)
    return cleanse.strip_prefix(demographics_df, "cid", silver.ERP_CUSTOMER_PREFIX)


def remove_separator(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return locations with hyphens removed from customer numbers."""
    return cleanse.remove_separator(read_table(spark, snapshot_dir, LOCATIONS), "cid")


def null_future_dates(
    spark: SparkSession, snapshot_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return demographics with birth dates after ``as_of`` set to null."""
    return cleanse.null_future_dates(
        read_table(spark, snapshot_dir, DEMOGRAPHICS), "bdate", as_of
    )


def stamp_load_time(
    spark: SparkSession, snapshot_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return silver customers with the load timestamp set to the start of ``as_of``."""
    customers_df = read_silver(spark, snapshot_dir)[CUSTOMERS]
    return silver.stamp_load_time(customers_df, datetime.combine(as_of, time.min))


def assign_surrogate_key(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return silver customers with surrogate keys assigned from 1 in customer id order."""
    customers_df = read_silver(spark, snapshot_dir)[CUSTOMERS]
    return modeling.assign_surrogate_key(customers_df, ["cst_id"], "customer_key")


def resolve_by_precedence(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each customer's CRM and ERP gender along with the resolved value."""
    tables = read_silver(spark, snapshot_dir)
    joined_df = join_demographics(tables[CUSTOMERS], tables[DEMOGRAPHICS])
    return joined_df.select("cst_id", "cst_gndr", "gen", "new_gen")


def current_versions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the silver product versions that are still valid."""
    return modeling.filter_current_versions(
        read_silver(spark, snapshot_dir)[PRODUCTS], "prd_end_dt"
    )
