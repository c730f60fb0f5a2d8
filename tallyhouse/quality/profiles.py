"""Data profiling, cleansing previews and reconciliation for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.text import match_key
from tallyhouse.model import silver as cleansing
from tallyhouse.model.gold import join_demographics
from tallyhouse.model.star import Star
from tallyhouse.operators.cleanse import preview_mapping
from tallyhouse.operators.joins import join_null_safe, union_all
from tallyhouse.operators.profiling import labelled, profile_values
from tallyhouse.quality.findings import CATEGORY_TEXT_COLUMNS
from tallyhouse.session import create_summary_df
from tallyhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
)
from tallyhouse.sources.snapshot import Tables
from tallyhouse.sources.warehouse import BRONZE, SILVER, Warehouse

CODED_COLUMNS = {
    CUSTOMERS: ("cst_marital_status", "cst_gndr"),
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    LOCATIONS: ("cntry",),
    CATEGORIES: CATEGORY_TEXT_COLUMNS,
}


def profile_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every table and view in the bronze, silver and gold layers."""
    count_dfs = [
        labelled(
            df.agg(F.count("*").alias("row_count")),
            layer=layer,
            table_name=name,
            kind=kind,
        )
        for layer, name, kind, df in warehouse.relations()
    ]
    schema = "layer STRING, table_name STRING, kind STRING, row_count BIGINT"
    return union_all(count_dfs or [create_summary_df(warehouse.spark, [], schema)])


def profile_domains(bronze: Tables, silver: Tables) -> DataFrame:
    """Profile the values of each coded column in bronze and silver to reveal inconsistent spellings."""
    return union_all(
        labelled(profile_values(tables[table], columns), layer=layer, table_name=table)
        for layer, tables in ((BRONZE, bronze), (SILVER, silver))
        for table, columns in CODED_COLUMNS.items()
    )


def profile_category_combinations(categories_df: DataFrame) -> DataFrame:
    """Count rows per category, subcategory and maintenance flag to reveal inconsistent classification."""
    return categories_df.groupBy(*CATEGORY_TEXT_COLUMNS).agg(
        F.count("*").alias("row_count")
    )


def profile_source_conflicts(silver: Tables) -> DataFrame:
    """Return each pair of CRM and ERP gender values with the resolved value and customer count."""
    return (
        join_demographics(silver[CUSTOMERS], silver[DEMOGRAPHICS])
        .groupBy("cst_gndr", "gen", "new_gen")
        .agg(F.count_distinct("cst_id").alias("customer_count"))
        .orderBy("cst_gndr", "gen")
    )


def preview_mappings(bronze: Tables) -> DataFrame:
    """Return each raw ERP gender and country value with its standardized value."""
    genders_df = preview_mapping(
        bronze[DEMOGRAPHICS], "gen", cleansing.standardize_gender
    )
    countries_df = preview_mapping(
        bronze[LOCATIONS], "cntry", cleansing.standardize_country
    )
    return labelled(genders_df, column_name="gen").unionByName(
        labelled(countries_df, column_name="cntry")
    )


def reconcile_customer_sources(silver: Tables) -> DataFrame:
    """Return customer numbers missing from the CRM or either ERP feed, with row counts per source.

    Numbers are compared on the same normalized join key as in the customer dimension. Null keys never
    match, so any null numbers are always reported as one row.
    """
    sources = {
        "crm_rows": (CUSTOMERS, "cst_key"),
        "demographic_rows": (DEMOGRAPHICS, "cid"),
        "location_rows": (LOCATIONS, "cid"),
    }
    numbers_df = union_all(
        labelled(
            silver[table].select(match_key(column).alias("customer_number")),
            source=name,
        )
        for name, (table, column) in sources.items()
    )
    return (
        numbers_df.groupBy("customer_number")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
        .where(F.isnull("customer_number") | (F.least(*sources) == 0))
    )


def reconcile_layers(bronze_sales_df: DataFrame, star: Star) -> DataFrame:
    """Reconcile order line counts and sales amounts across layers by order month.

    Repairs change amounts between bronze and silver; duplicate dimension rows cause join fan-out in gold.
    """
    bronze_silver_totals_df = (
        cleansing.silver_sales(
            bronze_sales_df.withColumn("raw_amount", F.col("sls_sales")), "repaired"
        )
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count("*").alias("bronze_lines"),
            F.sum("raw_amount").alias("bronze_amount"),
            F.count_if("repaired").alias("repaired_lines"),
            F.sum("sls_sales").alias("silver_amount"),
        )
    )
    fanout_factor = F.greatest("products", F.lit(1)) * F.greatest("customers", F.lit(1))
    is_orphan = F.least("products", "customers") == 0
    gold_totals_df = (
        star.lines_with_matches(products=star.products, customers=star.customers)
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.sum(fanout_factor).alias("gold_lines"),
            F.sum(fanout_factor * F.col("sales_amount")).alias("gold_amount"),
            F.sum(F.when(is_orphan, fanout_factor).otherwise(0)).alias("orphan_lines"),
        )
    )
    return join_null_safe(bronze_silver_totals_df, gold_totals_df, ["order_month"])
