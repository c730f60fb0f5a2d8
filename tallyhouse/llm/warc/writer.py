"""Write web pages to ``.warc.gz`` files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.joins import attach
from tallyhouse.llm.common.tasks import Batches, map_batches, rebatch
from tallyhouse.llm.warc import records
from tallyhouse.sources.files import child, list_file_names, rename

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_HEADER_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive output settings. ``records_per_file`` limits each file, ``segment_bytes`` each block."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 1 << 16
    gzip_level: int = 3


def _with_revisit_targets(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``responder``: for duplicate payloads, the largest id of the pages sharing the payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_df = pages_df.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    duplicates_df = (
        pages_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("responder"))
        .where(F.col("first") < F.col("responder"))
    )
    return attach(pages_df, duplicates_df.drop("first"), "content")


def _format_page_records(
    page: dict, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    page_id = page["page_id"]
    original_page_id = page["responder"]
    payload = page["payload"]
    is_revisit = None not in (page_id, original_page_id) and page_id < original_page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": records.record_id(page_id, page["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{records.sha1_base32(payload)}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            records.record_id(original_page_id, page["content"]) if is_revisit else None
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    body = b"" if is_revisit else records.chunked(payload, layout.chunk_bytes)
    return records.format_segmented_record(
        fields, records.CHUNKED_RESPONSE_HEAD + body, layout.segment_bytes
    )


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip the final zero byte of a gzip member, first appending an empty member if needed.

    A member ends with the high byte of its uncompressed size, which is 0 if it is empty or under 16 MiB.
    """
    return (member + records.compress_record(b"", 1) if member[-1] else member)[:-1]


def write_archives(
    pages_df: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to a new ``folder``, one gzip member per record.

    The payload is the UTF-8 HTML with chunked transfer encoding; null is treated as empty. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the
    response and the others as revisits of it. Large responses are split into continuation records.

    A page with a null id is always written as a response, and a missing URL defaults to ``about:blank``.
    Rows with the same id and payload get the same record id. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress_batches(batches: Batches) -> Batches:
        for batch in rebatch(batches, "payload"):
            members = [
                _strip_trailing_zero_byte(
                    records.compress_record(record, layout.gzip_level)
                )
                for page in batch.to_pylist()
                for record in _format_page_records(page, warc_date, layout)
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members_df = map_batches(
        _with_revisit_targets(pages_df, min_revisit_bytes),
        compress_batches,
        "member binary",
    )
    # Spark's text writer copies bytes unchanged and commits each task once on any file system. The
    # NUL line separator after each row restores the zero byte stripped from the gzip member.
    writer = members_df.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        folder, "none", lineSep="\0"
    )
    for name in list_file_names(spark, folder):
        if name.endswith(".txt"):
            rename(
                spark,
                child(folder, name),
                child(folder, name.removesuffix(".txt") + ".warc.gz"),
            )
