"""Entry points that run the load plans against a snapshot folder.

Each writes to the given warehouse or location, defaulting to a new one in scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_from_int
from tallyhouse.model.star import read_silver, read_star
from tallyhouse.plans import analyses, layers, repair
from tallyhouse.plans import run as runs
from tallyhouse.plans.incremental import (
    KeyedSalesTable,
    IncrementalSalesTable,
    merge_customer_export,
)
from tallyhouse.plans.run import LoadRun, TableLoad
from tallyhouse.quality import profiles
from tallyhouse.session import create_summary_df
from tallyhouse.sources.files import child
from tallyhouse.sources.line_archive import restore_files
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    FEED_LINES,
    NEXT_CUSTOMER_EXPORT,
    SALES,
    STORED_CUSTOMERS,
    STORED_PRODUCTS,
    STORED_SALES,
)
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.snapshot import DEFAULT_AS_OF, read_bronze, read_table
from tallyhouse.sources.stored import VersionedTable
from tallyhouse.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

# Ship dates at which the second and third batches of a snapshot's sales start.
DELIVERY_STARTS = (date(2023, 1, 1), date(2023, 7, 1))


def _create_load_run(spark: SparkSession, warehouse: Warehouse | None) -> LoadRun:
    return LoadRun(warehouse or Warehouse.temporary(spark))


def _summarize_loads(
    spark: SparkSession, results: list[TableLoad], *metric_names: str
) -> DataFrame:
    rows = [{"table_name": result.table_name, **result.counts} for result in results]
    columns = ["table_name STRING", *(f"{name} BIGINT" for name in metric_names)]
    return create_summary_df(spark, rows, ", ".join(columns))


def load_bronze(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the archived CSV feeds into bronze; return each table's row, reject and null counts."""
    source_folder = restore_files(read_table(spark, folder, FEED_LINES))
    results = layers.load_bronze(_create_load_run(spark, warehouse), source_folder)
    return _summarize_loads(spark, results, "row_count", "rejected_count", "null_count")


def load_silver(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Cleanse the raw tables into silver; return each table's input row, output row, null and 'n/a' counts."""
    results = layers.load_silver(
        _create_load_run(spark, warehouse), read_bronze(spark, folder), as_of
    )
    return _summarize_loads(
        spark, results, "bronze_rows", "row_count", "null_count", "na_count"
    )


def publish_gold(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the star schema and both reports; return each table's row count and total sales."""
    results = layers.publish_gold(
        _create_load_run(spark, warehouse), read_silver(spark, folder, as_of), as_of
    )
    return _summarize_loads(spark, results, "row_count", "total_sales")


def refresh_warehouse(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild and audit all layers from the archived CSV feeds; return the customer report."""
    warehouse = warehouse or Warehouse.temporary(spark)
    source_folder = restore_files(read_table(spark, folder, FEED_LINES))
    layers.refresh(source_folder, warehouse, as_of, run_id, origin=folder)
    return warehouse.table(GOLD, "report_customers").read()


def load_audit(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load the archived CSV feeds into bronze and silver; return the load log entries."""
    run = _create_load_run(spark, None)
    layers.load_bronze(run, restore_files(read_table(spark, folder, FEED_LINES)))
    layers.load_silver(run, run.warehouse.layer(BRONZE), as_of)
    return runs.read_load_log(run.warehouse).drop("run_id", "started_at", "seconds")


def profile_tables(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build a warehouse from the raw tables; return every relation it lists, with its row count."""
    run = _create_load_run(spark, None)
    layers.register_bronze_snapshot(run, folder)
    layers.load_silver(run, run.warehouse.layer(BRONZE), as_of)
    layers.publish_gold(run, run.warehouse.layer(SILVER), as_of)
    return profiles.profile_tables(run.warehouse)


def run_analyses(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Save the standard analyses of a frozen star schema; return each result's row count."""
    results = analyses.run_analyses(
        _create_load_run(spark, warehouse), read_star(spark, folder, as_of).frozen()
    )
    return _summarize_loads(spark, results, "row_count").withColumnRenamed(
        "table_name", "analysis_name"
    )


def merge_customer_snapshot(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the initial customer export and merge the next one into it; return the merged table."""
    customers_table = VersionedTable(
        spark, location or create_scratch_folder(spark, "customers")
    )
    if not customers_table.versions():
        merge_customer_export(customers_table, read_table(spark, folder, CUSTOMERS))
    merge_customer_export(
        customers_table, read_table(spark, folder, NEXT_CUSTOMER_EXPORT)
    )
    return customers_table.read()


def backfill_late_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load customers and sales, merge the next export and backfill missing customer keys; return the sales."""
    location = location or create_scratch_folder(spark, "backfill")
    customers_table = VersionedTable(spark, child(location, "customers"))
    keyed_sales = KeyedSalesTable(spark, child(location, "sales"))
    if not customers_table.versions():
        merge_customer_export(customers_table, read_table(spark, folder, CUSTOMERS))
    if not keyed_sales.table.versions():
        keyed_sales.store(read_table(spark, folder, SALES), customers_table.read())
    merge_customer_export(
        customers_table, read_table(spark, folder, NEXT_CUSTOMER_EXPORT)
    )
    keyed_sales.backfill(customers_table.read())
    return keyed_sales.table.read()


def repair_stored_star(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a repaired copy of the snapshot's star schema; return the fact table with its fault columns."""
    run = _create_load_run(spark, warehouse)
    stored_dfs = (
        read_table(spark, folder, name)
        for name in (STORED_SALES, STORED_PRODUCTS, STORED_CUSTOMERS)
    )
    repair.repair_star(run, *stored_dfs)
    return run.warehouse.table(GOLD, "fact_sales").read()


def incremental_sales_load(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    batch_start_dates: Sequence[date] = DELIVERY_STARTS,
) -> DataFrame:
    """Load the sales incrementally in batches ordered by ship date; return the monthly summary.

    Lines without a valid ship date are included in the last batch.
    """
    sales_table = IncrementalSalesTable(
        spark, location or create_scratch_folder(spark, "ledger")
    )
    sales_df = read_table(spark, folder, SALES)
    # Valid yyyyMMdd integers sort chronologically, and filtering on the raw integer allows file skipping.
    ship_date = F.col("sls_ship_dt")
    is_valid_date = date_from_int("sls_ship_dt").isNotNull()
    bounds = [0, *(int(f"{day:%Y%m%d}") for day in sorted(batch_start_dates))]
    for start, end in pairwise(bounds):
        sales_table.apply(
            f"before {end}",
            sales_df.where((ship_date >= start) & (ship_date < end) & is_valid_date),
        )
    sales_table.apply(
        "latest", sales_df.where((ship_date >= bounds[-1]) | ~is_valid_date)
    )
    return sales_table.summary.read()
