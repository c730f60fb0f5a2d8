"""Run the streaming jobs over all data currently available in a snapshot folder.

Each function returns its output table. Pass an earlier run's ``location`` to resume from its checkpoint.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.star import read_star
from tallyhouse.session import run_concurrently
from tallyhouse.sources.line_archive import (
    encode_file_id,
    land_new_files,
    extract_file_id,
)
from tallyhouse.sources.schemas import CUSTOMERS, FEED_LINES, SALES
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.snapshot import DEFAULT_AS_OF, read_table, stream_table
from tallyhouse.streaming import jobs


def _resolve_location(spark: SparkSession, location: str | None = None) -> str:
    return location or create_scratch_folder(spark, "stream")


def stream_feed_files(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write archived sales files to the landing folder, ingest them and return a summary per file."""
    archive_df = read_table(spark, folder, FEED_LINES).where(F.col("feed") == SALES)
    location = _resolve_location(spark, location)
    landing_folder = land_new_files(archive_df, SALES, location)
    part_stats_df = jobs.summarize_source_files(
        jobs.create_sales_csv_sink(spark, landing_folder, location).catch_up()
    )
    file_names_df = archive_df.select("file_name").distinct()
    return (
        part_stats_df.join(
            file_names_df, extract_file_id("source_file") == encode_file_id("file_name")
        )
        .groupBy("file_name")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in part_stats_df.drop("source_file").columns
            )
        )
    )


def stream_fact_sales(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the product and customer dimensions, then stream order lines into the fact table and return it."""
    star = read_star(spark, folder, as_of)
    products_df, customers_df = run_concurrently(
        spark, [star.products.rows, star.customers.rows]
    )
    sales_stream = stream_table(spark, folder, SALES)
    return jobs.create_fact_sink(
        sales_stream, products_df, customers_df, _resolve_location(spark, location)
    ).catch_up()


def stream_latest_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Stream the CRM records and return the latest cleansed record for each customer."""
    customers_stream = stream_table(spark, folder, CUSTOMERS)
    return jobs.latest_customers(
        customers_stream, _resolve_location(spark, location)
    ).catch_up()


def stream_daily_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Stream the order lines and return sales metrics per order date."""
    sales_stream = stream_table(spark, folder, SALES)
    return jobs.daily_sales(sales_stream, _resolve_location(spark, location)).catch_up()


def stream_customer_segments(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Stream the order lines and return each customer's total sales, lifespan and segment."""
    sales_stream = stream_table(spark, folder, SALES)
    return jobs.customer_segments(
        sales_stream, _resolve_location(spark, location)
    ).catch_up()
