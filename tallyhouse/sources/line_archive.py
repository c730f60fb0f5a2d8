"""Validate and restore feeds archived in the ``feed_lines`` table, which has one row per file line."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.labels import first_match
from tallyhouse.functions.numbers import int_div
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.feeds import check_lines, get_feed_folder
from tallyhouse.sources.files import child, list_folder_names, make_folder, rename
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.sources.scratch import materialize, create_scratch_folder

LINES_PER_PART = 1_000_000

_PARTITION_COLUMNS = ("feed", "file", "part")

# Hex encoding doubles the length, which must stay within the 255-byte name limit of most file systems.
_MAX_FILE_NAME_BYTES = 120


def _feed_schema_cases() -> list[tuple[Column, StructType]]:
    return [(F.col("feed") == feed, schema) for feed, schema in FEED_SCHEMAS.items()]


def _get_first_line_numbers(lines_df: DataFrame, file_col: str) -> DataFrame:
    return lines_df.groupBy("feed", file_col).agg(F.min("line_no").alias("line_no"))


def get_rejected_lines(archive_df: DataFrame) -> DataFrame:
    """Return the archived lines that a load would reject, with the reason and the invalid column."""
    invalid_df = (
        archive_df.where(F.col("feed").isin(*FEED_SCHEMAS))
        .transform(check_lines, _feed_schema_cases())
        .dropna(subset="reason")
        .select(
            "line_id",
            "feed",
            "file_name",
            "line_no",
            "reason",
            "bad_column",
            "line_text",
        )
    )
    headers_df = _get_first_line_numbers(archive_df, "file_name")
    return join_null_safe(invalid_df, headers_df, headers_df.columns, "anti")


def encode_file_id(file_name_col: str) -> Column:
    """Hex-encode an archived file's name as a path-safe ID. Long names are shortened to a hash and suffix."""
    short_name = F.concat_ws(
        "...", F.md5(file_name_col), F.right(file_name_col, F.lit(20))
    )
    name = F.when(
        F.octet_length(file_name_col) > _MAX_FILE_NAME_BYTES, short_name
    ).otherwise(F.col(file_name_col))
    return F.concat(F.lit("x"), F.hex(name))


def extract_file_id(path_col: str) -> Column:
    """Extract the ``encode_file_id`` value from a restored part's path, or null for any other path."""
    return F.nullif(
        F.regexp_extract(path_col, r"/file=(x[0-9A-F]*)/part=[^/]+/[^/]+$", 1),
        F.lit(""),
    )


def resolve_original_file_name(path_col: str) -> Column:
    """Decode the archived file name from a restored part's path. Other paths are returned unchanged."""
    return F.coalesce(
        F.unhex(F.substr(extract_file_id(path_col), F.lit(2))).cast("string"), path_col
    )


def restore_files(
    archive_df: DataFrame,
    feeds: Iterable[str] = tuple(FEED_SCHEMAS),
    part_size: int = LINES_PER_PART,
    folder: str | None = None,
) -> str:
    """Write the archived lines of ``feeds`` as CSV files to a new source ``folder`` and return its path.

    Each file is restored as ``feed=<name>/file=<id>/part=<n>``. Every part has a header and at most
    ``part_size`` data lines, so large files are written in parallel.
    """
    spark = archive_df.sparkSession
    feeds = list(feeds)
    lines_df = archive_df.where(F.col("feed").isin(feeds)).select(
        "feed",
        encode_file_id("file_name").alias("file"),
        int_div("line_no", F.lit(part_size)).alias("part"),
        "line_no",
        "line_text",
    )
    parts_df = materialize(
        lines_df.groupBy(*_PARTITION_COLUMNS).agg(F.min("line_no").alias("line_no"))
    )
    data_df = join_null_safe(
        lines_df,
        _get_first_line_numbers(parts_df, "file"),
        ["feed", "file", "line_no"],
        "anti",
    )
    header = first_match(
        [
            (condition, ",".join(schema.names))
            for condition, schema in _feed_schema_cases()
        ]
    )
    headers_df = parts_df.select(*_PARTITION_COLUMNS, header.alias("line_text"))

    folder = folder or create_scratch_folder(spark, "feeds")
    (
        data_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(*_PARTITION_COLUMNS)
        .sortWithinPartitions(*_PARTITION_COLUMNS, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*_PARTITION_COLUMNS)
        .text(folder)
    )
    for feed in feeds:
        make_folder(spark, get_feed_folder(folder, feed))
    return folder


def land_new_files(archive_df: DataFrame, feed: str, location: str) -> str:
    """Restore each of a feed's archived files once to a landing folder under ``location``; return its path.

    Each delivery is staged first, then published together with its file manifest in a single rename.
    """
    spark = archive_df.sparkSession
    landing_folder = child(location, "landing")
    make_folder(spark, landing_folder)
    lines_df = archive_df.where(F.col("feed") == feed)
    file_names_df = lines_df.select("file_name").distinct()
    # The leading underscore hides the manifests from the file stream that reads this folder.
    if manifest_paths := [
        child(landing_folder, delivery_id, "_files", "names")
        for delivery_id in list_folder_names(spark, landing_folder)
    ]:
        file_names_df = file_names_df.join(
            spark.read.schema(file_names_df.schema).parquet(*manifest_paths),
            "file_name",
            "anti",
        )
    file_names_df = materialize(file_names_df)
    if not file_names_df.isEmpty():
        delivery_id = uuid4().hex
        staging_folder = child(location, "arriving", delivery_id)
        feed_folder = get_feed_folder(
            restore_files(
                lines_df.join(file_names_df, "file_name", "semi"),
                [feed],
                folder=staging_folder,
            ),
            feed,
        )
        file_names_df.write.parquet(child(feed_folder, "_files", "names"))
        rename(spark, feed_folder, child(landing_folder, delivery_id))
    return landing_folder
