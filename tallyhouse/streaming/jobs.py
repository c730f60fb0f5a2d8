"""Streaming jobs. Each returns a sink that can be run with ``start`` or ``catch_up``.

Order lines can arrive over a year late and must still be counted, so no job sets a watermark. State
is one small row per day or customer, and each task partially aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.segments import DEFAULT_SEGMENTATION, Segmentation
from tallyhouse.functions.dates import month_diff
from tallyhouse.model.gold import fact_sales
from tallyhouse.model.silver import (
    CUSTOMER_RECENCY_COLUMNS,
    silver_sales,
    cleanse_customers,
)
from tallyhouse.sources.feeds import ACCEPTED, parse_lines, stream_lines
from tallyhouse.sources.schemas import FEED_SCHEMAS, SALES
from tallyhouse.sources.snapshot import FILES_PER_BATCH
from tallyhouse.streaming.sinks import AppendSink, UpsertSink


def create_sales_csv_sink(
    spark: SparkSession,
    landing_folder: str,
    location: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> AppendSink:
    """Create a sink that ingests and cleanses sales CSV files from a landing folder, in any order.

    Cleansed rows go to the ``status=accepted`` partition, and malformed lines go to ``status=rejected``
    with their rejection reasons. Both are written in one commit, so every line is accounted for.
    """

    def parse_and_cleanse(batch_df: DataFrame) -> DataFrame:
        return silver_sales(parse_lines(batch_df, FEED_SCHEMAS[SALES]))

    lines_stream = stream_lines(spark, landing_folder, files_per_batch)
    return AppendSink(
        lines_stream,
        location,
        parse_and_cleanse,
        partition_by=["status"],
        reading_session=spark,
    )


def summarize_source_files(lines_df: DataFrame) -> DataFrame:
    """Return row counts and total sales per source file from the ``create_sales_csv_sink`` table."""
    is_accepted = F.col("status") == ACCEPTED
    return lines_df.groupBy("source_file").agg(
        F.count_if(is_accepted).alias("accepted_count"),
        F.count_if(~is_accepted).alias("rejected_count"),
        F.count_if(is_accepted & F.isnull("sls_order_dt")).alias("undated_count"),
        F.sum("sls_sales").alias("total_sales"),
    )


def create_fact_sink(
    raw_lines: DataFrame, products_df: DataFrame, customers_df: DataFrame, location: str
) -> AppendSink:
    """Create a sink that cleanses order lines, joins static dimensions and appends to the fact table.

    Large dimensions are filtered to each micro-batch's join keys, and hot keys are detected per batch.
    """

    def build_fact_rows(batch_df: DataFrame) -> DataFrame:
        return fact_sales(
            silver_sales(batch_df), products_df, customers_df, narrow=True
        )

    return AppendSink(raw_lines, location, build_fact_rows)


def latest_customers(
    records: DataFrame, location: str, retained_states: int | None = None
) -> UpsertSink:
    """Upsert each customer's latest cleansed record and ``record_count``, regardless of arrival order."""
    latest_df = (
        records.dropna(subset="cst_id")
        .groupBy("cst_id")
        .agg(
            F.max(F.struct(*CUSTOMER_RECENCY_COLUMNS)).alias("newest"),
            F.count("*").alias("record_count"),
        )
        .select("cst_id", "newest.*", "record_count")
    )
    customers_df = cleanse_customers(latest_df).select(*records.columns, "record_count")
    return UpsertSink(customers_df, location, ["cst_id"], retained_states)


def daily_sales(
    raw_lines: DataFrame, location: str, retained_states: int | None = None
) -> UpsertSink:
    """Upsert line count, repaired line count, sales and quantity per order date, including late data."""
    daily_totals_df = (
        silver_sales(raw_lines, repair_flag="repaired")
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("repaired").alias("repaired_lines"),
            F.sum("sls_sales").alias("total_sales"),
            F.sum("sls_quantity").alias("total_quantity"),
        )
    )
    return UpsertSink(daily_totals_df, location, ["order_date"], retained_states)


def customer_segments(
    raw_lines: DataFrame,
    location: str,
    segments: Segmentation = DEFAULT_SEGMENTATION,
    retained_states: int | None = None,
) -> UpsertSink:
    """Upsert total sales, lifespan and segment per customer, ignoring lines with a null customer ID or order date."""
    customer_metrics_df = (
        silver_sales(raw_lines)
        .dropna(subset=["sls_cust_id", "sls_order_dt"])
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
            F.sum("sls_sales").alias("total_sales"),
        )
        .withColumn("life_span_month", month_diff("first_order", "last_order"))
    )
    segment_col = segments.customer_segment(
        F.col("life_span_month"), F.col("total_sales")
    )
    segmented_df = customer_metrics_df.withColumn("customer_segment", segment_col)
    return UpsertSink(segmented_df, location, ["customer_id"], retained_states)
