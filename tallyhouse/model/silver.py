"""Silver layer: cleansed versions of the raw tables, keeping their table and column names."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleanse import (
    KeyPart,
    dedup_latest,
    derive_validity,
    fill_missing,
    map_codes,
    null_future_dates,
    parse_int_dates,
    remove_separator,
    repair_measures,
    split_composite_key,
    standardize_values,
    strip_prefix,
    trim_columns,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.snapshot import LazyTables, Tables

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Some ERP customer numbers have this prefix; CRM customer numbers never do.
ERP_CUSTOMER_PREFIX = "NAS"

# The composite key CY-GV-QA-00006951-S splits into category CY_GV and product number QA-00006951-S.
CATEGORY_ID = KeyPart(start=1, length=5, swap=("-", "_"))
PRODUCT_NUMBER = KeyPart(start=7)

PRODUCT_DEFAULTS = {"prd_cost": 0}
CUSTOMER_NAME_COLUMNS = ("cst_firstname", "cst_lastname")

# Keep the latest record. The other columns break ties so the result is independent of input order.
CUSTOMER_RECENCY_COLUMNS = (
    "cst_create_date",
    "cst_key",
    *CUSTOMER_NAME_COLUMNS,
    "cst_marital_status",
    "cst_gndr",
)
VERSION_TIE_BREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")

LOAD_TIME_COLUMN = "dwh_create_date"


def cleanse_customers(records: DataFrame) -> DataFrame:
    """Trim names and map codes to labels in CRM customer records."""
    return (
        records.transform(trim_columns, CUSTOMER_NAME_COLUMNS)
        .transform(map_codes, "cst_marital_status", MARITAL_STATUSES)
        .transform(map_codes, "cst_gndr", CRM_GENDERS)
    )


def silver_customers(records: DataFrame) -> DataFrame:
    """Deduplicate to the latest record for each customer id and cleanse the result."""
    return cleanse_customers(
        dedup_latest(records, ["cst_id"], CUSTOMER_RECENCY_COLUMNS)
    )


def rebuild_product_validity(versions: DataFrame) -> DataFrame:
    """Set each version's end date to the day before the next version with the exact same raw key starts."""
    return derive_validity(
        versions, ["prd_key"], "prd_start_dt", "prd_end_dt", VERSION_TIE_BREAKERS
    )


def silver_products(versions: DataFrame) -> DataFrame:
    """Return all product versions with split keys, default costs, line labels and rebuilt validity."""
    return (
        rebuild_product_validity(versions)
        .transform(
            split_composite_key,
            "prd_key",
            {"cat_id": CATEGORY_ID, "prd_key": PRODUCT_NUMBER},
        )
        .transform(fill_missing, PRODUCT_DEFAULTS)
        .transform(map_codes, "prd_line", PRODUCT_LINES)
        .select("prd_id", "cat_id", *versions.drop("prd_id").columns)
    )


def silver_sales(lines: DataFrame, repair_flag: str | None = None) -> DataFrame:
    """Parse the dates and repair the measures of all order lines. Supports streaming DataFrames.

    ``repair_flag`` names an extra column that indicates whether the amount or the price changed.
    """
    parsed_df = parse_int_dates(lines, schemas.SALES_DATE_COLUMNS)
    return repair_measures(parsed_df, *schemas.SALES_MEASURE_COLUMNS, flag=repair_flag)


def standardize_gender(people: DataFrame) -> DataFrame:
    return map_codes(people, "gen", ERP_GENDERS)


def silver_demographics(people: DataFrame, as_of: date) -> DataFrame:
    """Return ERP demographics keyed by CRM customer number, with future birth dates set to null."""
    return (
        people.transform(strip_prefix, "cid", ERP_CUSTOMER_PREFIX)
        .transform(null_future_dates, "bdate", as_of)
        .transform(standardize_gender)
    )


def standardize_country(locations: DataFrame) -> DataFrame:
    return standardize_values(locations, "cntry", COUNTRIES)


def silver_locations(locations: DataFrame) -> DataFrame:
    """Return ERP locations keyed by CRM customer number, with standardized country names."""
    return standardize_country(remove_separator(locations, "cid"))


def silver_categories(categories: DataFrame) -> DataFrame:
    """Return the ERP product categories unchanged."""
    return categories.select(*schemas.FEED_SCHEMAS[schemas.CATEGORIES].names)


def build_silver_tables(bronze: Tables, as_of: date) -> Tables:
    """Return the six silver tables, each built lazily from its bronze table on access."""
    transforms = {
        schemas.CUSTOMERS: silver_customers,
        schemas.PRODUCTS: silver_products,
        schemas.SALES: silver_sales,
        schemas.DEMOGRAPHICS: partial(silver_demographics, as_of=as_of),
        schemas.LOCATIONS: silver_locations,
        schemas.CATEGORIES: silver_categories,
    }
    return LazyTables(transforms, lambda name: transforms[name](bronze[name]))


def stamp_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add a load timestamp column set to ``loaded_at``, defaulting to the session's local time."""
    load_time = (
        F.lit(loaded_at.isoformat()).cast("timestamp_ntz")
        if loaded_at
        else F.localtimestamp()
    )
    return df.withColumn(LOAD_TIME_COLUMN, load_time)
