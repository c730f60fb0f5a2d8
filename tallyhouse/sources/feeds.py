"""Strict parsing of the CRM and ERP CSV feeds against their declared schemas.

Each file starts with a header. Every comma is a delimiter and fields map to columns by position.
Quotes and whitespace are treated as data, and an empty field is null. A line is either accepted
in full or rejected with a reason, so a malformed line never produces a partially populated row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions import materialize_column
from tallyhouse.functions.labels import first_match
from tallyhouse.operators.joins import union_all
from tallyhouse.sources import schemas
from tallyhouse.sources.files import child, exists
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import create_file_stream_reader
from tallyhouse.sources.splits import create_single_split_session

# Glob pattern for each feed's files, relative to the source folder.
FEED_FILES = {
    schemas.CUSTOMERS: "source_crm/cust_info*.csv",
    schemas.PRODUCTS: "source_crm/prd_info*.csv",
    schemas.SALES: "source_crm/sales_details*.csv",
    schemas.DEMOGRAPHICS: "source_erp/CUST_AZ12*.csv",
    schemas.LOCATIONS: "source_erp/LOC_A101*.csv",
    schemas.CATEGORIES: "source_erp/PX_CAT_G1V2*.csv",
}

ACCEPTED, REJECTED = "accepted", "rejected"
REJECT_COLUMNS = ("source_file", "reason", "bad_column", "line_text")

# Patterns a field must match before casting. A cast alone would accept padding and partial dates.
_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_FIELD_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
}

# Read files as text: Spark's CSV reader casts too leniently, doesn't report which field is invalid,
# and silently skips lines made up of control characters, even when that line is the header.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def get_feed_folder(source_folder: str, feed: str) -> str:
    return child(source_folder, f"feed={feed}")


def resolve_feed_path(spark: SparkSession, source_folder: str, feed: str) -> str:
    """Return the ``feed=<name>`` folder if it exists, otherwise the feed's glob pattern."""
    folder = get_feed_folder(source_folder, feed)
    return folder if exists(spark, folder) else child(source_folder, FEED_FILES[feed])


def _first_invalid_column(schema: StructType) -> Column:
    """Return the name of the first column whose value in ``fields`` is invalid for its type, or null."""
    cases = []
    for position, column in enumerate(schema):
        type_name = column.dataType.simpleString()
        if type_name == "string":
            continue
        field = F.get("fields", position)
        matched_text = F.regexp_extract(
            field, rf"\A{_FIELD_PATTERNS.get(type_name, '.*')}\z", 0
        )
        cases.append(
            ((field != "") & matched_text.try_cast(type_name).isNull(), column.name)
        )
    return first_match(cases).cast("string")


def check_lines(
    lines: DataFrame, layouts: Sequence[tuple[Column, StructType]]
) -> DataFrame:
    """Split each non-blank ``line_text`` into ``fields`` and add ``reason`` and ``bad_column``.

    ``layouts`` holds (condition, schema) pairs that select the schema to validate a line against.
    ``reason`` is 'field_count' for the wrong number of fields, otherwise 'bad_value' if a field is
    invalid for its type, otherwise null. A trailing carriage return is stripped from the last field.
    """
    text = F.col("line_text")
    content = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    field_count_matches = F.size("fields") == first_match(
        [(condition, len(schema)) for condition, schema in layouts]
    )
    checked_df = (
        lines.where(~F.ltrim(text).isin("", "\r"))
        .withColumn("fields", materialize_column(F.split(content, ",")))
        .withColumn("bad_column", F.lit(None).cast("string"))
    )
    # One projection per schema keeps each generated method small enough for the JVM to compile.
    for condition, schema in layouts:
        invalid_column = F.when(
            condition & field_count_matches, _first_invalid_column(schema)
        )
        checked_df = checked_df.withColumn(
            "bad_column", materialize_column(F.coalesce("bad_column", invalid_column))
        )
    reason = first_match(
        [
            (~field_count_matches, "field_count"),
            (F.isnotnull("bad_column"), "bad_value"),
        ]
    )
    return checked_df.withColumn("reason", reason)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of a file, folder or glob, one split per partition as ``parse_lines`` requires."""
    lines = _with_file_metadata(
        create_single_split_session(spark).read.options(**_TEXT_OPTIONS).text(path)
    )
    # Rebind to the caller's session: a union uses its first input's session, but the scan keeps its own config.
    empty_df = spark.range(0).select(
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in lines.dtypes)
    )
    return empty_df.limit(0).union(lines)


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the lines of files arriving in a folder, in micro-batches suitable for ``parse_lines``."""
    reader = create_file_stream_reader(
        create_single_split_session(spark), files_per_batch
    )
    return _with_file_metadata(reader.options(**_TEXT_OPTIONS).text(folder))


def _extract_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers, replace invalid UTF-8 and add ``place``, the line's zero-based index in its split."""
    # Each task reads one split, so the header is the first row of the split that starts at offset 0.
    indexed_df = lines.withColumn(
        "place", F.monotonically_increasing_id() % _ROWS_PER_TASK
    )
    data_df = indexed_df.where((F.col("split_start") > 0) | (F.col("place") > 0))
    return data_df.withColumn(
        "line_text", materialize_column(F.make_valid_utf8("line_text"))
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of ``read_lines`` or a ``stream_lines`` batch, skipping headers and blank lines.

    ``status`` marks each line as accepted or rejected. Accepted lines populate the schema's columns;
    rejected lines populate ``reason``, ``bad_column`` and ``line_text``. Both include ``source_file``.
    """
    is_valid = F.isnull("reason")
    typed_columns = []
    for position, column in enumerate(schema):
        field = F.get("fields", position)
        value = F.when(is_valid & (field != ""), field.try_cast(column.dataType))
        typed_columns.append(value.alias(column.name))
    return (
        check_lines(_extract_data_lines(lines), [(F.lit(True), schema)])
        .withColumn("line_text", F.when(~is_valid, F.col("line_text")))
        .select(*typed_columns, *REJECT_COLUMNS)
        .withColumn(
            "status", materialize_column(F.when(is_valid, ACCEPTED).otherwise(REJECTED))
        )
    )


def parse_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse a CSV file, folder or glob into accepted and rejected lines in a single pass."""
    return parse_lines(read_lines(spark, path), schema)


def ingest_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return the accepted lines of a CSV file, folder or glob as typed rows."""
    return (
        parse_feed(spark, path, schema)
        .where(F.col("status") == ACCEPTED)
        .select(schema.names)
    )


def get_rejects_with_line_numbers(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return the rejected lines of a CSV file, folder or glob with their one-based ``line_no``.

    The line number is the position within the split plus the line count of the file's preceding
    splits. Counting takes a second pass, but large files are still read in parallel and never sorted.
    """
    lines = read_lines(spark, path)
    split_keys = ["source_file", "split_start"]
    running_total = F.sum("count").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    offsets_df = (
        lines.groupBy(split_keys)
        .count()
        .select(*split_keys, (running_total - F.col("count")).alias("lines_before"))
    )
    rejects_df = check_lines(
        _extract_data_lines(lines), [(F.lit(True), schema)]
    ).dropna(subset="reason")
    line_no = (F.col("lines_before") + F.col("place") + 1).alias("line_no")
    return rejects_df.join(materialize(offsets_df), split_keys).select(
        line_no, *REJECT_COLUMNS
    )


def validate_feeds(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return a source folder's rejected lines with ``feed`` and ``line_no``, for correction upstream."""
    return union_all(
        get_rejects_with_line_numbers(
            spark, resolve_feed_path(spark, source_folder, feed), schema
        ).withColumn("feed", F.lit(feed))
        for feed, schema in schemas.FEED_SCHEMAS.items()
    )
