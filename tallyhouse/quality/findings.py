"""Data quality checks that return the offending rows or values for investigation.

Most checks run on both the bronze and the silver table. Cleansing doesn't fix every issue, and the
``layer`` column shows which ones remain.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import materialize_column
from tallyhouse.functions.dates import date_to_int
from tallyhouse.functions.labels import first_match
from tallyhouse.functions.text import match_key, padded_side
from tallyhouse.model.gold import FACT_COLUMNS
from tallyhouse.model.silver import (
    CATEGORY_ID,
    CUSTOMER_NAME_COLUMNS,
    ERP_CUSTOMER_PREFIX,
    PRODUCT_NUMBER,
)
from tallyhouse.model.star import Star
from tallyhouse.operators import checks
from tallyhouse.operators.cleanse import KeyPart
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.profiling import labelled, profile_values
from tallyhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)
from tallyhouse.sources.snapshot import Tables
from tallyhouse.sources.warehouse import BRONZE, SILVER

# Earlier birth dates are considered implausible for a living customer.
EARLIEST_BIRTH_DATE = date(1924, 1, 1)

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}
NAME_COLUMNS = {CUSTOMERS: CUSTOMER_NAME_COLUMNS, PRODUCTS: ("prd_nm",)}
CATEGORY_TEXT_COLUMNS = ("cat", "subcat", "maintenance")

ORDER_DATE, *LATER_DATES = SALES_DATE_COLUMNS
_ORDER_LINE_KEY = ("sls_ord_num", "sls_prd_key", "sls_cust_id")


def _union_layers(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    return labelled(bronze_df, layer=BRONZE).unionByName(
        labelled(silver_df, layer=SILVER)
    )


def _check_both_layers(
    bronze: Tables, silver: Tables, table: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return _union_layers(check(bronze[table]), check(silver[table]))


def check_primary_keys(bronze: Tables, silver: Tables) -> DataFrame:
    """Return null or duplicate customer ids and product version ids."""

    def find_invalid_keys(tables: Tables) -> DataFrame:
        return union_all(
            checks.check_primary_key(tables[table], [key])
            .withColumnRenamed(key, "key_value")
            .transform(labelled, table_name=table)
            for table, key in PRIMARY_KEYS.items()
        )

    return _union_layers(find_invalid_keys(bronze), find_invalid_keys(silver))


def check_whitespace(bronze: Tables, silver: Tables) -> DataFrame:
    """Return names and category values with leading or trailing spaces, with their ``side`` and row count."""

    def find_padded_values(
        tables: Tables, columns_by_table: dict[str, tuple[str, ...]]
    ) -> DataFrame:
        return union_all(
            checks.check_whitespace(tables[table], columns)
            .transform(profile_values, columns)
            .transform(labelled, table_name=table)
            for table, columns in columns_by_table.items()
        )

    bronze_df = find_padded_values(
        bronze, {**NAME_COLUMNS, CATEGORIES: CATEGORY_TEXT_COLUMNS}
    )
    return (
        _union_layers(bronze_df, find_padded_values(silver, NAME_COLUMNS))
        .withColumnRenamed("column_value", "padded_value")
        .withColumn("side", padded_side("padded_value"))
        .dropna(subset="side")
        .select(
            "layer", "table_name", "column_name", "padded_value", "side", "row_count"
        )
    )


def _find_unmatched_versions(
    versions_df: DataFrame, key_name: str, part: KeyPart, reference_df: DataFrame
) -> DataFrame:
    other_columns = versions_df.drop("prd_id", "prd_key").columns
    keyed_df = versions_df.select(
        "prd_id", "prd_key", part.of("prd_key").alias(key_name), *other_columns
    )
    return checks.check_referential_integrity(
        keyed_df, match_key(key_name), reference_df
    )


def get_category_keys(bronze: Tables) -> DataFrame:
    return bronze[CATEGORIES].select(match_key("id"))


def get_sold_product_keys(bronze: Tables) -> DataFrame:
    return bronze[SALES].select(match_key("sls_prd_key"))


def check_unknown_category(bronze: Tables) -> DataFrame:
    """Return bronze product versions whose category id is missing from the ERP category table."""
    return _find_unmatched_versions(
        bronze[PRODUCTS], "category_id", CATEGORY_ID, get_category_keys(bronze)
    )


def check_unsold_products(bronze: Tables) -> DataFrame:
    """Return bronze product versions whose product number doesn't appear on any order line."""
    sold_keys_df = get_sold_product_keys(bronze)
    return _find_unmatched_versions(
        bronze[PRODUCTS], "product_number", PRODUCT_NUMBER, sold_keys_df
    )


def check_product_cost(bronze: Tables, silver: Tables) -> DataFrame:
    """Return product versions with a missing or negative cost."""

    def check(versions_df: DataFrame) -> DataFrame:
        costs_df = versions_df.select("prd_id", "prd_key", "prd_cost")
        return checks.check_non_negative(costs_df, "prd_cost")

    return _check_both_layers(bronze, silver, PRODUCTS, check)


def check_validity_order(bronze: Tables, silver: Tables) -> DataFrame:
    """Return product versions that end before they start. Silver dates are cast to midnight timestamps."""
    validity_columns = ("prd_start_dt", "prd_end_dt")

    def check(versions_df: DataFrame) -> DataFrame:
        timestamps = [F.col(name).cast("timestamp_ntz") for name in validity_columns]
        return checks.check_validity_order(versions_df, *validity_columns).select(
            "prd_id", "prd_key", *timestamps
        )

    return _check_both_layers(bronze, silver, PRODUCTS, check)


def check_int_dates(bronze: Tables) -> DataFrame:
    """Return bronze order lines with an invalid yyyyMMdd date, which cleansing sets to null."""
    return checks.check_int_dates(bronze[SALES], SALES_DATE_COLUMNS).select(
        *_ORDER_LINE_KEY, *SALES_DATE_COLUMNS
    )


def check_date_sequence(bronze: Tables, silver: Tables) -> DataFrame:
    """Return order lines whose ship or due date precedes the order date, with dates as yyyyMMdd integers."""
    bronze_df = checks.check_date_sequence(bronze[SALES], ORDER_DATE, LATER_DATES)
    parsed_df = silver[SALES].withColumn(ORDER_DATE, materialize_column(ORDER_DATE))
    silver_df = checks.check_date_sequence(parsed_df, ORDER_DATE, LATER_DATES)
    return _union_layers(
        bronze_df.select(*_ORDER_LINE_KEY, *SALES_DATE_COLUMNS),
        silver_df.select(
            *_ORDER_LINE_KEY,
            *(date_to_int(name).alias(name) for name in SALES_DATE_COLUMNS),
        ),
    )


def check_measures(bronze: Tables, silver: Tables) -> DataFrame:
    """Return each invalid combination of amount, quantity and price, with its order line count."""

    def check(sales_df: DataFrame) -> DataFrame:
        return checks.check_measures(sales_df, *SALES_MEASURE_COLUMNS, distinct=True)

    return _check_both_layers(bronze, silver, SALES, check)


def check_key_prefix(bronze: Tables, silver: Tables) -> DataFrame:
    """Return ERP customers whose customer number has the prefix that prevents joining to the CRM."""

    def check(demographics_df: DataFrame) -> DataFrame:
        prefixed_df = checks.check_key_prefix(
            demographics_df, "cid", ERP_CUSTOMER_PREFIX
        )
        return prefixed_df.select("cid", "bdate", "gen")

    return _check_both_layers(bronze, silver, DEMOGRAPHICS, check)


def check_birth_dates(bronze: Tables, silver: Tables, as_of: date) -> DataFrame:
    """Return ERP customers whose birth date is before ``EARLIEST_BIRTH_DATE`` or after ``as_of``."""

    def check(demographics_df: DataFrame) -> DataFrame:
        birth_dates_df = demographics_df.select("cid", "bdate")
        return checks.check_date_range(
            birth_dates_df, "bdate", EARLIEST_BIRTH_DATE, as_of
        )

    return _check_both_layers(bronze, silver, DEMOGRAPHICS, check)


def check_join_fanout(star: Star) -> DataFrame:
    """Return duplicate business keys in the dimensions, which cause fan-out when joined to sales."""
    duplicate_dfs = []
    for dimension in (star.customers, star.products):
        spec = dimension.spec
        duplicates_df = checks.check_unique(
            spec.linked(dimension.rows(spec.business_key)), spec.link
        )
        business_key = F.col(spec.link).cast("string").alias("business_key")
        duplicate_dfs.append(
            labelled(
                duplicates_df.select(business_key, "duplicate_count"),
                table_name=spec.name,
            )
        )
    return union_all(duplicate_dfs)


def check_surrogate_unique(star: Star) -> DataFrame:
    """Return duplicate surrogate keys. A correctly built star schema has none."""
    return union_all(
        checks.check_unique(dimension.rows(dimension.spec.key), dimension.spec.key)
        .withColumnRenamed(dimension.spec.key, "surrogate_key")
        .transform(labelled, table_name=dimension.spec.name)
        for dimension in (star.customers, star.products)
    )


def get_dimension_keys(star: Star) -> dict[str, DataFrame]:
    return {
        dim.spec.key: dim.rows(dim.spec.key) for dim in (star.products, star.customers)
    }


def check_fact_orphans(star: Star) -> DataFrame:
    """Return fact rows with no matching dimension row. ``missing`` is 'product', 'customer' or 'both'."""
    orphans_df = checks.check_fact_orphans(
        star.sales(), get_dimension_keys(star), star.keys_in_use
    )
    missing_dimension = first_match(
        [
            (F.col("customer_key_found"), "product"),
            (F.col("product_key_found"), "customer"),
        ],
        "both",
    )
    return orphans_df.select(*FACT_COLUMNS, missing_dimension.alias("missing"))
