"""Read ``.warc.gz`` and ``.warc`` files: parse records, reassemble segments and decode payloads.

A corrupt record neither fails the job nor is silently dropped: it is kept with a null payload, and
its ``problem`` column describes the error. Only a file with a corrupt gzip stream fails the read,
unless ``spark.sql.files.ignoreCorruptFiles`` is set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.common.joins import attach
from tallyhouse.llm.common.tasks import (
    DEFAULT_BATCH_BYTES,
    Batches,
    map_batches,
    map_column,
)
from tallyhouse.llm.warc import records
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.splits import create_single_split_session

# A payload may contain the record start marker, so each file must be read as a single split.
_WHOLE_FILE_BYTES = 1 << 40

_METADATA_COLUMNS = ("record_type", "page_id", "url", "refers_to_id", "stated_digest")

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_id": pa.string(),
        "stated_digest": pa.string(),
        "origin_id": pa.string(),
        "segment_number": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
    }
)
_DECODED_TYPE = pa.struct({"payload": pa.binary(), "digest": pa.string()})
_UNSEGMENTED_SCHEMA = pa.schema(
    [
        *map(_RECORD_SCHEMA.field, ("record_id", *_METADATA_COLUMNS)),
        ("decoded", _DECODED_TYPE),
    ]
)


def _record_to_row(record: records.Record) -> dict:
    fields = record.fields
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": records.parse_int_field(fields, "page-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to_id": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "origin_id": fields.get("warc-segment-origin-id"),
        "segment_number": records.parse_int_field(fields, "warc-segment-number"),
        "total_length": records.parse_int_field(fields, "warc-segment-total-length"),
        "block": record.block,
    }


def _is_segment(record: records.Record) -> bool:
    return (
        "warc-segment-number" in record.fields
        or "warc-segment-origin-id" in record.fields
    )


def _decode_block(block: bytes | None) -> tuple[bytes | None, str | None] | None:
    if block is None:
        return None
    payload = records.extract_http_payload(block)
    return payload, None if payload is None else records.sha1_base32(payload)


def _segment_to_row(record: records.Record) -> dict | None:
    return _record_to_row(record) if _is_segment(record) else None


def _unsegmented_to_row(record: records.Record) -> dict | None:
    return (
        None
        if _is_segment(record)
        else {**_record_to_row(record), "decoded": _decode_block(record.block)}
    )


def _iter_records(batches: Batches) -> Iterator[records.Record]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["piece"])
    )
    for _, chunks in groupby(rows, itemgetter(0)):
        # Spark splits each file on RECORD_START and drops the delimiter, so restore it.
        prefixes = chain([b""], repeat(records.RECORD_START))
        yield from records.parse_records(
            prefix + chunk.as_py() for prefix, (_, chunk) in zip(prefixes, chunks)
        )


def _read_file_chunks(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    chunks_df = spark.read.text(
        folder, lineSep=records.RECORD_START.decode(), pathGlobFilter=pattern
    )
    return chunks_df.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("value").cast("binary").alias("piece"),
    )


def _scan_records(
    spark: SparkSession,
    folder: str,
    to_row: Callable[[records.Record], dict | None],
    schema: pa.Schema,
) -> DataFrame:
    """Parse records into rows, streaming each file through one task so it is never fully in memory."""

    def parse_batches(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for record in _iter_records(batches):
            if row := to_row(record):
                rows.append(row)
                batch_bytes += len(record.block or b"") + sum(
                    map(len, record.fields.values())
                )
            if batch_bytes >= DEFAULT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    single_split_spark = create_single_split_session(spark, _WHOLE_FILE_BYTES)
    chunks_df = _read_file_chunks(spark, folder, "*.warc.gz").union(
        _read_file_chunks(single_split_spark, folder, "*.warc")
    )
    return map_batches(chunks_df, parse_batches, from_arrow_schema(schema).toDDL())


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read first segments and continuation records as written, each with its part of the ``block``."""
    return _scan_records(spark, folder, _segment_to_row, _RECORD_SCHEMA)


def reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Reassemble segments, which may span files, into one row per record.

    Segments must be numbered consecutively from 1, and their lengths must sum to the total length
    declared by the last one. Identical segments are deduplicated.
    """
    grouped_df = segments_df.groupBy(
        F.coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.max(F.when(F.isnull("origin_id"), F.struct(*_METADATA_COLUMNS))).alias(
            "first"
        ),
        F.sort_array(
            F.array_distinct(F.collect_set(F.struct("segment_number", "block")))
        ).alias("parts"),
        F.max("total_length").alias("total_length"),
    )
    segment_numbers = F.col("parts.segment_number")
    blocks = F.col("parts.block")
    n_segments = F.size("parts")
    actual_length = F.aggregate(
        blocks, F.lit(0).cast("long"), lambda acc, block: acc + F.length(block)
    )
    problem = (
        F.when(F.isnull(actual_length), "cut short")
        .when(
            F.size(F.array_distinct(segment_numbers)) < n_segments,
            "conflicting segments",
        )
        .when(
            ~segment_numbers.eqNullSafe(F.sequence(F.lit(1), n_segments))
            | F.isnull("total_length"),
            "missing segment",
        )
        .when(actual_length != F.col("total_length"), "wrong total length")
    )
    # Concatenating as strings copies each byte only once and leaves the binary data unchanged.
    block = F.array_join(blocks.cast("array<string>"), "").cast("binary")
    return grouped_df.select(
        "record_id",
        "first.*",
        n_segments.alias("n_segments"),
        problem.alias("problem"),
        F.when(F.isnull(problem), block).alias("block"),
    )


def _decode_blocks(blocks: pa.Array) -> pa.Array:
    return pa.array(list(map(_decode_block, blocks.to_pylist())), _DECODED_TYPE)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per logical record, with its decoded ``payload`` and base32 SHA-1 digest.

    A declared digest is verified if it is a base32 SHA-1. Revisit records have a null payload. The
    files are scanned twice so that only segments are shuffled; all other records are decoded map-side.
    """
    unsegmented_df = _scan_records(
        spark, folder, _unsegmented_to_row, _UNSEGMENTED_SCHEMA
    ).withColumns(
        {"n_segments": F.lit(1), "problem": F.when(F.isnull("decoded"), "cut short")}
    )
    decoded = map_column("block", _decode_blocks, "payload binary, digest string")
    reassembled_df = (
        reassemble_segments(read_segments(spark, folder))
        .withColumn("decoded", decoded)
        .drop("block")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    records_df = unsegmented_df.unionByName(reassembled_df).withColumn(
        "decoded", F.when(~is_revisit, F.col("decoded"))
    )
    expected_digest = F.nullif(
        F.regexp_extract(F.upper("stated_digest"), "^SHA1:([A-Z2-7]{32})$", 1),
        F.lit(""),
    )
    problem = F.coalesce(
        "problem",
        F.when(~is_revisit & F.isnull("decoded.digest"), "broken framing"),
        F.when(expected_digest != F.col("decoded.digest"), "wrong digest"),
    )
    return records_df.select(
        "record_id",
        *_METADATA_COLUMNS,
        "n_segments",
        problem.alias("problem"),
        F.when(F.isnull(problem), F.col("decoded.payload")).alias("payload"),
        F.when(F.isnull(problem), F.col("decoded.digest")).alias("payload_digest"),
    )


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deduplicated list of the response, revisit and corrupt records in the archives.

    A revisit inherits ``payload_bytes`` and ``payload_digest`` from the response it references, and
    ``refers_to`` holds that response's page id. The result is empty if the folder has no archives.
    """
    payloads_df = read_payloads(spark, folder).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    metadata_df = materialize(
        payloads_df.drop("payload", "url", "stated_digest").distinct()
    )
    captures_df = metadata_df.where(
        F.col("record_type").isin("response", "revisit") | F.isnotnull("problem")
    )
    originals_df = metadata_df.where(F.isnotnull("payload_digest")).select(
        F.col("record_id").alias("refers_to_id"),
        F.struct("page_id", "payload_bytes", "payload_digest").alias("original"),
    )
    referenced_df = originals_df.join(
        metadata_df.select("refers_to_id").distinct(), "refers_to_id", "semi"
    )
    is_orphan = (F.col("record_type") == "revisit") & F.isnull("original")
    return attach(captures_df, referenced_df, "refers_to_id").select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "original.payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "n_segments",
        F.coalesce("problem", F.when(is_orphan, "missing original")).alias("problem"),
    )
