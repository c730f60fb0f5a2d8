"""Data quality audits that count the failures of all checks in a layer, in one pass per table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.text import has_prefix, match_key
from tallyhouse.model.gold import FACT_SALES
from tallyhouse.model.silver import CATEGORY_ID, ERP_CUSTOMER_PREFIX, PRODUCT_NUMBER
from tallyhouse.model.star import Dimension, Star
from tallyhouse.operators import checks
from tallyhouse.operators.joins import join_null_safe, flag_membership, union_all
from tallyhouse.operators.profiling import labelled
from tallyhouse.quality import findings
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


@dataclass(frozen=True)
class CheckedTable:
    """A table with one boolean flag column per check, which is true for rows that fail the check."""

    rows: DataFrame
    checks: tuple[str, ...] = ()

    def failing(self, **conditions: Column) -> CheckedTable:
        """Add row-level checks, each given as a condition that is true for failing rows."""
        return CheckedTable(
            self.rows.withColumns(conditions), (*self.checks, *conditions)
        )

    def failing_repeats(
        self, name: str, key: Column, allow_null: bool = True
    ) -> CheckedTable:
        """Add a uniqueness check on ``key``. If ``allow_null`` is false, every null key also fails."""
        keyed_df = self.rows.withColumn("_key", key)
        with_counts_df = join_null_safe(
            keyed_df, checks.check_unique(keyed_df, "_key"), ["_key"]
        )
        is_invalid = F.isnotnull("duplicate_count") | (
            F.isnull("_key") & F.lit(not allow_null)
        )
        flagged_df = with_counts_df.select(*self.rows.columns, is_invalid.alias(name))
        return CheckedTable(flagged_df, (*self.checks, name))

    def failing_unlisted(
        self, name: str, value: Column, reference_df: DataFrame
    ) -> CheckedTable:
        """Add a referential integrity check that flags a non-null ``value`` missing from ``reference_df``."""
        membership_df = flag_membership(self.rows, value, reference_df, "_listed")
        is_invalid = value.isNotNull() & ~F.col("_listed")
        flagged_df = membership_df.select(*self.rows.columns, is_invalid.alias(name))
        return CheckedTable(flagged_df, (*self.checks, name))

    def counts(self) -> DataFrame:
        totals_df = self.rows.agg(
            F.count("*").alias("rows_checked"),
            *(F.count_if(name).alias(name) for name in self.checks),
        )
        return totals_df.unpivot(
            "rows_checked", list(self.checks), "check_name", "rows_failing"
        ).select(
            "check_name",
            "rows_checked",
            "rows_failing",
            (F.col("rows_failing") == 0).alias("passed"),
        )


@dataclass(frozen=True)
class Audit:
    """The data quality checks for one layer. Checks are read-only, and failures are non-blocking."""

    tables: Mapping[str, CheckedTable]

    def counts(self) -> DataFrame:
        """Return one row per table and check, with checked and failing row counts and a pass flag."""
        return union_all(
            labelled(table.counts(), table_name=name)
            for name, table in self.tables.items()
        )

    def offending_rows(self, table_name: str, check_name: str) -> DataFrame:
        """Return the rows of a table that fail the given check."""
        table = self.tables[table_name]
        if check_name not in table.checks:
            raise KeyError(
                f"{table_name} has the checks {table.checks}, not {check_name!r}"
            )
        return table.rows.where(F.col(check_name)).drop(*table.checks)


def _build_common_checks(tables: Tables, as_of: date) -> dict[str, CheckedTable]:
    """Build the checks shared by the bronze and silver layers."""

    def check_master_data(table: str) -> CheckedTable:
        key = F.col(findings.PRIMARY_KEYS[table])
        return (
            CheckedTable(tables[table])
            .failing_repeats("check_primary_keys", key, allow_null=False)
            .failing(check_whitespace=rules.is_padded(findings.NAME_COLUMNS[table]))
        )

    return {
        CUSTOMERS: check_master_data(CUSTOMERS),
        PRODUCTS: check_master_data(PRODUCTS).failing(
            check_product_cost=rules.is_missing_or_negative("prd_cost"),
            check_validity_order=rules.is_out_of_sequence(
                "prd_start_dt", ["prd_end_dt"]
            ),
        ),
        SALES: CheckedTable(tables[SALES]).failing(
            check_date_sequence=rules.is_out_of_sequence(
                findings.ORDER_DATE, findings.LATER_DATES
            ),
            check_measures=rules.has_invalid_measures(*SALES_MEASURE_COLUMNS),
        ),
        DEMOGRAPHICS: CheckedTable(tables[DEMOGRAPHICS]).failing(
            check_key_prefix=has_prefix("cid", ERP_CUSTOMER_PREFIX),
            check_birth_dates=rules.is_out_of_range(
                "bdate", findings.EARLIEST_BIRTH_DATE, as_of
            ),
        ),
    }


def audit_bronze(bronze: Tables, as_of: date) -> Audit:
    """Audit the bronze tables for issues that cleansing needs to handle."""
    tables = _build_common_checks(bronze, as_of)
    category_id, product_number = (
        match_key(part.of("prd_key")) for part in (CATEGORY_ID, PRODUCT_NUMBER)
    )
    tables[PRODUCTS] = (
        tables[PRODUCTS]
        .failing_unlisted(
            "check_unknown_category", category_id, findings.get_category_keys(bronze)
        )
        .failing_unlisted(
            "check_unsold_products",
            product_number,
            findings.get_sold_product_keys(bronze),
        )
    )
    tables[SALES] = tables[SALES].failing(
        check_int_dates=rules.has_invalid_date(SALES_DATE_COLUMNS)
    )
    tables[CATEGORIES] = CheckedTable(bronze[CATEGORIES]).failing(
        check_whitespace=rules.is_padded(findings.CATEGORY_TEXT_COLUMNS)
    )
    return Audit(tables)


def audit_silver(silver: Tables, as_of: date) -> Audit:
    """Audit the silver tables for issues that remain after cleansing."""
    return Audit(_build_common_checks(silver, as_of))


def _check_dimension(dimension: Dimension) -> CheckedTable:
    spec = dimension.spec
    return (
        CheckedTable(dimension.rows())
        .failing_repeats("surrogate_key_repeated", F.col(spec.key))
        .failing_repeats("business_key_repeated", spec.comparable(spec.business_key))
    )


def audit_gold(star: Star) -> Audit:
    """Audit the star schema for dimension key uniqueness and fact table referential integrity."""
    flagged_df = checks.flag_matched_keys(
        star.sales(), findings.get_dimension_keys(star), star.keys_in_use
    )
    product_found = F.col("product_key_found")
    customer_found = F.col("customer_key_found")
    fact = CheckedTable(flagged_df).failing(
        missing_product=~product_found,
        missing_product_or_customer=~(product_found & customer_found),
    )
    dimensions = {
        dim.spec.name: _check_dimension(dim) for dim in (star.customers, star.products)
    }
    return Audit({**dimensions, FACT_SALES: fact})
