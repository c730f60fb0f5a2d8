"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

RECORD_START = b"WARC/1."

CHUNKED_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_NUMBER = re.compile(r"-?[0-9]{1,19}")


class Record(NamedTuple):
    """A WARC record: header fields by lowercase name, and the block (None if it cannot be delimited)."""

    fields: dict[str, str]
    block: bytes | None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a 64-bit integer, returning None if it is missing or invalid."""
    text = fields.get(name, "")
    return (
        int(text) if _NUMBER.fullmatch(text) and -(2**63) <= int(text) < 2**63 else None
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines that follow the first line of a WARC or HTTP header."""
    text = header.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _HEADER_FOLD.sub(" ", text)
    pairs = (line.partition(":") for line in text.split("\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP/1.1 chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def _decode_chunked(message: bytes, offset: int) -> bytes | None:
    chunks = []
    while chunk_header := _CHUNK_HEADER.match(message, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if end > len(message) or not (line_end := _LINE_END.match(message, end)):
            break
        chunks.append(message[chunk_header.end() : end])
        offset = line_end.end()
    return None


def extract_http_payload(block: bytes) -> bytes | None:
    """Return the HTTP response body without chunk framing, or None if the framing is malformed.

    Chunk extensions and trailers are dropped. A block that is not an HTTP response is returned as is.
    """
    if not block.startswith(b"HTTP/"):
        return block
    if not (blank_line := _BLANK_LINE.search(block)):
        return None
    encoding = _parse_header_fields(block[: blank_line.start()]).get(
        "transfer-encoding", ""
    )
    return (
        _decode_chunked(block, blank_line.end())
        if encoding.lower().endswith("chunked")
        else block[blank_line.end() :]
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a single record, omitting fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def format_segmented_record(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuations if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_fields, block[start : start + segment_bytes])


def record_id(*parts: object) -> str:
    """Return a deterministic, name-based UUID so that a retried task writes the same records."""
    digest = hashlib.sha256(repr(parts).encode()).hexdigest()
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-8{digest[13:16]}-8{digest[17:20]}-{digest[20:32]}>"


def compress_record(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, wbits=zlib.MAX_WBITS + 16)


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from a stream of arbitrarily sized chunks, buffering one record at a time.

    Bytes between records are skipped. A record that is truncated by the end of the archive, or has no
    valid ``Content-Length``, is yielded with ``block`` set to None.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while (record_start := buffer.find(RECORD_START)) < 0:
            del buffer[: -len(RECORD_START)]
            if not read_next_chunk():
                return
        while not (blank_line := _BLANK_LINE.search(buffer, record_start)):
            if not read_next_chunk():
                yield Record(_parse_header_fields(buffer[record_start:]), None)
                return
        fields = _parse_header_fields(buffer[record_start : blank_line.start()])
        block_start = blank_line.end()
        content_length = parse_int_field(fields, "content-length")
        block_end = block_start + max(content_length or 0, 0)
        while len(buffer) < block_end and read_next_chunk():
            pass
        is_complete = (
            content_length == block_end - block_start and len(buffer) >= block_end
        )
        yield Record(
            fields, bytes(buffer[block_start:block_end]) if is_complete else None
        )
        del buffer[: block_end if is_complete else block_start]
