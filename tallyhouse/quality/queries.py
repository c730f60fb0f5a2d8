"""Data quality queries on the bronze tables in a snapshot folder and the layers derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.silver import CUSTOMER_RECENCY_COLUMNS, build_silver_tables
from tallyhouse.model.star import read_silver, read_star, read_stored_star
from tallyhouse.operators import cleanse, profiling
from tallyhouse.quality import audits, findings, identity, profiles
from tallyhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    SALES,
    SALES_MEASURE_COLUMNS,
)
from tallyhouse.sources.snapshot import DEFAULT_AS_OF, Tables, read_bronze, read_table


def _read_layers(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> tuple[Tables, Tables]:
    bronze = read_bronze(spark, folder)
    return bronze, build_silver_tables(bronze, as_of)


def audit_bronze(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the bronze rows that fail each check."""
    return audits.audit_bronze(read_bronze(spark, folder), as_of).counts()


def audit_silver(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the silver rows that still fail each check after cleansing."""
    return audits.audit_silver(read_silver(spark, folder, as_of), as_of).counts()


def audit_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Count the star schema rows with duplicate keys or unmatched foreign keys."""
    return audits.audit_gold(read_star(spark, folder)).counts()


def audit_stored_star(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gold audit on the snapshot's stored star schema to see whether it needs repair."""
    return audits.audit_gold(read_stored_star(spark, folder)).counts()


def check_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate surrogate keys in the snapshot's stored dimensions."""
    return findings.check_surrogate_unique(read_stored_star(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return null or duplicate customer ids and product version ids."""
    return findings.check_primary_keys(*_read_layers(spark, folder))


def check_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Return names and category values with leading or trailing spaces."""
    return findings.check_whitespace(*_read_layers(spark, folder))


def check_unknown_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions whose category is missing from the ERP category table."""
    return findings.check_unknown_category(read_bronze(spark, folder))


def check_unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return versions of products that were never ordered."""
    return findings.check_unsold_products(read_bronze(spark, folder))


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions with a missing or negative cost."""
    return findings.check_product_cost(*_read_layers(spark, folder))


def check_validity_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions that end before they start."""
    return findings.check_validity_order(*_read_layers(spark, folder))


def check_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with a yyyyMMdd integer that is not a valid date."""
    return findings.check_int_dates(read_bronze(spark, folder))


def check_date_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines whose ship or due date precedes the order date."""
    return findings.check_date_sequence(*_read_layers(spark, folder))


def check_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return incomplete or inconsistent combinations of amount, quantity and price."""
    return findings.check_measures(*_read_layers(spark, folder))


def check_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return ERP customer numbers with the prefix that prevents joining to the CRM."""
    return findings.check_key_prefix(*_read_layers(spark, folder))


def check_birth_dates(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return birth dates that are implausibly early or later than ``as_of``."""
    return findings.check_birth_dates(*_read_layers(spark, folder, as_of), as_of)


def check_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers and products duplicated by fan-out in the enrichment joins."""
    return findings.check_join_fanout(read_star(spark, folder))


def check_surrogate_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate surrogate keys in the dimensions; there should be none."""
    return findings.check_surrogate_unique(read_star(spark, folder))


def check_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows that lack a matching product or customer."""
    return findings.check_fact_orphans(read_star(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type and null count of each customer dimension column."""
    return profiling.profile_columns(
        read_star(spark, folder, dense_keys=False).customers.rows()
    )


def profile_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the values of each coded column before and after cleansing."""
    return profiles.profile_domains(*_read_layers(spark, folder))


def profile_category_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze rows per combination of category, subcategory and maintenance flag."""
    return profiles.profile_category_combinations(read_table(spark, folder, CATEGORIES))


def profile_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare CRM and ERP gender values and show the resolved value for each pair."""
    return profiles.profile_source_conflicts(read_silver(spark, folder))


def rank_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the records of each customer id from newest to oldest; deduplication keeps rank 1."""
    customers_df = read_table(spark, folder, CUSTOMERS)
    return cleanse.rank_duplicates(customers_df, ["cst_id"], CUSTOMER_RECENCY_COLUMNS)


def preview_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the repaired values for each invalid combination of amount, quantity and price."""
    return cleanse.preview_repairs(
        read_table(spark, folder, SALES), *SALES_MEASURE_COLUMNS
    )


def preview_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw ERP gender and country value with its standardized value."""
    return profiles.preview_mappings(read_bronze(spark, folder))


def reconcile_customer_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer numbers missing from the CRM or either ERP feed."""
    return profiles.reconcile_customer_sources(read_silver(spark, folder))


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly line counts and amounts from bronze to gold, including repair and orphan counts."""
    star = read_star(spark, folder, dense_keys=False)
    return profiles.reconcile_layers(read_table(spark, folder, SALES), star)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids that are transitively linked by shared customer numbers."""
    return identity.resolve_customer_identities(read_table(spark, folder, CUSTOMERS))
