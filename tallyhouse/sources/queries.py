"""Queries on the feed lines archived in a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import line_archive
from tallyhouse.sources.feeds import get_feed_folder, ingest_csv
from tallyhouse.sources.schemas import FEED_LINES, FEED_SCHEMAS, SALES
from tallyhouse.sources.snapshot import read_table


def ingest_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the archived sales CSV files into typed rows, skipping header, blank and malformed lines."""
    source_folder = line_archive.restore_files(
        read_table(spark, folder, FEED_LINES), [SALES]
    )
    return ingest_csv(spark, get_feed_folder(source_folder, SALES), FEED_SCHEMAS[SALES])


def rejected_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rejected line with its file, line number and reason, for correction upstream."""
    return line_archive.get_rejected_lines(read_table(spark, folder, FEED_LINES))
