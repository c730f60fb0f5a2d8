"""Pure-Python reference implementation of the feed parsing rules, used to verify the Spark reader."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq

from tallyhouse.sources.schemas import FEED_SCHEMAS


def _parse_field(field: str, data_type: str):
    if not field or data_type == "string":
        return field or None
    if data_type in ("int", "bigint"):
        limit = 2 ** (31 if data_type == "int" else 63)
        if re.fullmatch("[+-]?[0-9]+", field) and -limit <= int(field) < limit:
            return int(field)
        raise ValueError(field)
    timestamp = datetime.fromisoformat(field)
    if field == str(timestamp.date()):
        return timestamp.date() if data_type == "date" else timestamp
    if field == str(timestamp) and len(field) == 19 and data_type != "date":
        return timestamp
    raise ValueError(field)


def parse_archive(
    snapshot_dir: str,
) -> tuple[dict[str, list[tuple]], dict[str, list[str]]]:
    """Parse a snapshot's line archive and return the accepted rows and rejected lines, keyed by feed."""
    lines_by_file = defaultdict(list)
    for line in pq.read_table(f"{snapshot_dir}/feed_lines.parquet").to_pylist():
        if line["feed"] in FEED_SCHEMAS:
            lines_by_file[line["feed"], line["file_name"]].append(
                (line["line_no"], line["line_text"])
            )

    accepted = defaultdict(list)
    rejected = defaultdict(list)
    for (feed, _), lines in lines_by_file.items():
        data_types = [column.dataType.simpleString() for column in FEED_SCHEMAS[feed]]
        for _, text in sorted(lines)[1:]:
            content = text.removesuffix("\r")
            if not content.strip(" "):
                continue
            try:
                fields = zip(content.split(","), data_types, strict=True)
                accepted[feed].append(tuple(_parse_field(*field) for field in fields))
            except ValueError:
                rejected[feed].append(text)
    return accepted, rejected
