"""Round-trip tests for WARC archives. The corrupt records are synthetic test data."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.warc import records
from tallyhouse.llm.warc.reader import list_captures, read_payloads
from tallyhouse.llm.warc.writer import ArchiveLayout, write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    generate_text,
    read_rows,
    table,
)
from tests.support import count_rows_by_value, collect_rows

SMALL_LAYOUT = ArchiveLayout(segment_bytes=200, chunk_bytes=37, records_per_file=50)
CAPTURE_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_captures(pages, min_revisit_bytes=0):
    payloads = {(page_id, (html or "").encode()) for page_id, _, html in pages}
    for page_id, payload in payloads:
        duplicate_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id > page_id
        ]
        refers_to = (
            max(duplicate_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if refers_to is None else "revisit"
        ), refers_to


def make_segment(record_id, segment_number, block, total=None):
    response_headers = {"WARC-Type": "response", "WARC-Record-ID": record_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{record_id}{segment_number}",
        "WARC-Segment-Origin-ID": record_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total,
    }
    return records.format_record(
        {
            **(response_headers if segment_number == 1 else continuation_headers),
            **segment_headers,
        },
        block,
    )


@settings(database=None, deadline=None)
@given(st.binary(max_size=300), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        records.extract_http_payload(
            records.CHUNKED_RESPONSE_HEAD + records.chunked(payload, chunk_size)
        )
        == payload
    )


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"2;name=value\r\nab\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n",
            b"ab0123456789",
        ),
        (b"2\nab\n0\n\n", b"ab"),
        (b"2\r\nab\r\n", None),
        (b"1\r\nab\r\n0\r\n\r\n", None),
        (b"f" * 30 + b"\r\nab\r\n", None),
        (b"-2\r\nab\r\n0\r\n\r\n", None),
    ],
)
def test_chunk_framing(body, payload):
    assert (
        records.extract_http_payload(
            b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n" + body
        )
        == payload
    )


@pytest.mark.parametrize("size", [1, 5, 1000])
def test_parses_records_across_buffer_boundaries(size):
    blocks = [b"", b"WARC/1.1\r\nContent-Length: 3\r\n\r\n", b"\xff\x00"]
    stream = b"noise".join(
        records.format_record({}, block) for block in [*blocks, b"cut short"]
    )[:-8]
    buffers = [stream[start : start + size] for start in range(0, len(stream), size)]
    assert [record.block for record in records.parse_records(buffers)] == [
        *blocks,
        None,
    ]


def test_payloads_round_trip_across_segment_chunk_and_file_boundaries(
    spark, tmp_path, chance
):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "WARC/1.1\r\n\r\n0\r\n\r\nWARC/WARC/1.",
        generate_text(chance, 30_000),
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        table(
            spark, [(n, f"http://x/{n}", t) for n, t in enumerate(texts)], PAGES_SCHEMA
        ),
        str(archive_dir),
        SMALL_LAYOUT,
    )
    payloads_df = read_payloads(spark, str(archive_dir))
    assert count_rows_by_value(
        payloads_df.select("page_id", "url", "payload", "problem")
    ) == count_rows_by_value(
        (n, f"http://x/{n}", text.encode(), None) for n, text in enumerate(texts)
    )
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    ]
    assert sum(b"WARC-Type: continuation" in content for content in file_contents) > 10


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("least", [0, 4])
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path, least):
    pages = [
        (n, "http://x/a b\r\nPage-ID: 0", "é" * 300 if n % 3 else f"<p>{n}")
        for n in range(-5, 90)
    ]
    pages += [
        (90, None, None),
        (91, "", ""),
        (91, "", ""),
        (91, "u", "abc"),
        (92, "u", "abc"),
        pages[94],
    ]
    write_archives(
        table(spark, pages, PAGES_SCHEMA), str(tmp_path / "a"), SMALL_LAYOUT, least
    )
    assert count_rows_by_value(
        list_captures(spark, str(tmp_path / "a")).select(*CAPTURE_COLUMNS)
    ) == count_rows_by_value(expected_captures(pages, least))


def test_page_with_null_id_is_written_as_response(spark, tmp_path):
    write_archives(
        table(spark, [(None, "u", "x"), (1, "u", "x"), (2, "u", "x")], PAGES_SCHEMA),
        str(tmp_path / "a"),
    )
    record_types = dict(
        collect_rows(
            list_captures(spark, str(tmp_path / "a")).select("page_id", "record_type")
        )
    )
    assert record_types == {None: "response", 1: "revisit", 2: "response"}


def test_reports_corrupt_records_without_affecting_valid_records(spark, tmp_path):
    def make_response(record_id, block, **extra_headers):
        return records.format_record(
            {"WARC-Type": "response", "WARC-Record-ID": record_id, **extra_headers},
            block,
        )

    records_by_file = {
        "one": [
            make_segment("shuffled", 3, b"e", total=5),
            make_segment("shuffled", 2, b"cd"),
            make_segment("gap", 1, b"a"),
            make_segment("gap", 3, b"c", total=2),
            make_segment("headless", 2, b"b", total=2),
            make_segment("endless", 1, b"a"),
            make_segment("long", 1, b"a"),
            make_segment("long", 2, b"b", total=3),
            make_response("cut", b"0123456789")[:-9],
        ],
        "two": [
            make_segment("shuffled", 2, b"cd"),
            make_segment("shuffled", 1, b"\xff\xfe"),
            make_segment("twice", 1, b"a"),
            make_segment("twice", 2, b"b", total=2),
            make_segment("twice", 2, b"c", total=2),
            make_response("framing", records.CHUNKED_RESPONSE_HEAD + b"9\r\nab"),
            make_response(
                "altered",
                b"ab",
                **{"WARC-Payload-Digest": f"sha1:{records.sha1_base32(b'ba')}"},
            ),
        ],
    }
    for name, file_records in records_by_file.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            gzip.compress(b"".join(file_records))
        )
    assert count_rows_by_value(
        read_payloads(spark, str(tmp_path)).select("record_id", "problem", "payload")
    ) == count_rows_by_value(
        [
            ("shuffled", None, b"\xff\xfecde"),
            ("gap", "missing segment", None),
            ("headless", "missing segment", None),
            ("endless", "missing segment", None),
            ("long", "wrong total length", None),
            ("cut", "cut short", None),
            ("twice", "conflicting segments", None),
            ("framing", "broken framing", None),
            ("altered", "wrong digest", None),
        ]
    )


def test_uncompressed_archive_is_not_split_and_can_continue_gzipped_record(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    embedded_records = make_segment("quoted", 1, b"only text") * 30
    outer_record = records.format_record(
        {"WARC-Type": "response", "WARC-Record-ID": "whole"}, embedded_records
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(make_segment("parted", 1, b"one "))
    )
    (tmp_path / "b.warc").write_bytes(
        outer_record + make_segment("parted", 2, b"two", total=7)
    )
    payloads_df = read_payloads(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )
    assert count_rows_by_value(payloads_df) == count_rows_by_value(
        [("whole", embedded_records, None), ("parted", b"one two", None)]
    )


def test_reports_revisit_with_missing_original(spark, tmp_path):
    revisit = records.format_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "lost", "Page-ID": 1}, b""
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(revisit))
    assert collect_rows(list_captures(spark, str(tmp_path))) == [
        (1, None, None, "revisit", None, 1, "missing original")
    ]


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "a"))
    assert not collect_rows(list_captures(spark, str(tmp_path / "a")))


def test_archived_pages_query_lists_all_pages(spark, snapshot):
    pages = [tuple(page.values()) for page in read_rows(snapshot, "pages")]
    captures = queries.archived_pages(spark, snapshot).toArrow()
    assert count_rows_by_value(captures.select(CAPTURE_COLUMNS)) == count_rows_by_value(
        expected_captures(pages)
    )
    assert max(captures["n_segments"].to_pylist()) > 1
