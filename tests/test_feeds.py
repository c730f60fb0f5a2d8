from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse.sources.feeds import (
    resolve_feed_path,
    ingest_csv,
    get_rejects_with_line_numbers,
    parse_feed,
)
from tallyhouse.sources.line_archive import restore_files
from tallyhouse.sources.schemas import DEMOGRAPHICS, FEED_LINES, FEED_SCHEMAS, LOCATIONS
from tallyhouse.sources.snapshot import read_table
from tests.plain_feeds import parse_archive
from tests.support import (
    SINGLE_PARTITION_CONF,
    count_rows_by_value,
    create_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def odd_source(spark, odd_snapshot):
    return restore_files(read_table(spark, odd_snapshot, FEED_LINES))


@pytest.mark.parametrize("feed", FEED_SCHEMAS)
def test_ingesting_restored_files_matches_reference_parser(
    spark, odd_snapshot, odd_source, feed
):
    accepted, _ = parse_archive(odd_snapshot)
    ingested_df = ingest_csv(
        spark, resolve_feed_path(spark, odd_source, feed), FEED_SCHEMAS[feed]
    )
    assert ingested_df.schema == FEED_SCHEMAS[feed]
    assert count_rows_by_value(ingested_df) == count_rows_by_value(accepted[feed])


def test_lines_are_fully_parsed_or_rejected_with_reason(spark, tmp_path):
    # Deliberately malformed test data.
    lines = [
        "CID,BDATE,GEN",
        '"K1 ,2001-02-03,',
        "  ",
        "K2,2001-02-30,F",
        '"K,3",nonsense,F',
    ]
    csv_path = tmp_path / "people.csv"
    csv_path.write_bytes("\r\n".join(lines).encode())
    parsed_df = parse_feed(spark, str(csv_path), FEED_SCHEMAS[DEMOGRAPHICS])
    assert collect_rows(parsed_df.drop("source_file")) == [
        ('"K1 ', date(2001, 2, 3), None, None, None, None, "accepted"),
        (None, None, None, "bad_value", "bdate", "K2,2001-02-30,F\r", "rejected"),
        (None, None, None, "field_count", None, '"K,3",nonsense,F', "rejected"),
    ]
    assert parsed_df.first().source_file.endswith("/people.csv")


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_skips_only_first_line_of_each_file_as_header(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {"spark.sql.files.maxPartitionBytes": split_bytes, **SINGLE_PARTITION_CONF}
    )
    # Deliberately malformed test data.
    headers = [b"", b"\t", b"\r", b"\xef\xbb\xbf", b"K1,DE", b"cid,cntry"] * 5
    for file_index, header in enumerate(headers):
        (tmp_path / f"{file_index}.csv").write_bytes(
            header + b"\nK1,DE\n\t\n\x00\x00\n  \nK2,\xff"
        )
    parsed_df = parse_feed(spark, str(tmp_path), FEED_SCHEMAS[LOCATIONS])
    expected = [
        ("K1", "DE", None),
        (None, None, "\t"),
        (None, None, "\0\0"),
        ("K2", "\ufffd", None),
    ]
    assert parsed_df.sparkSession is spark
    assert count_rows_by_value(
        parsed_df.select("cid", "cntry", "line_text").coalesce(1)
    ) == count_rows_by_value(expected * len(headers))


def test_large_file_is_split_into_partitions_and_header_is_skipped_once(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "places.csv").write_text("cid,cntry\n" * 2001)
    ingested_df = ingest_csv(spark, str(tmp_path), FEED_SCHEMAS[LOCATIONS])
    assert ingested_df.rdd.getNumPartitions() > 10
    assert ingested_df.count() == 2000


@pytest.mark.parametrize("split_bytes", ["150", "128m"])
def test_reject_line_numbers_are_correct_across_splits_blank_lines_and_files(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {"spark.sql.files.maxPartitionBytes": split_bytes, **SINGLE_PARTITION_CONF}
    )
    # Deliberately malformed test data, including the header. One line spans multiple input splits.
    malformed_lines = {1: "header", 2: "first", 57: "x" * 400, 58: "a,b,c", 150: "last"}
    lines = [
        malformed_lines.get(line_no, f"K{line_no},DE" if line_no % 7 else "")
        for line_no in range(1, 151)
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines))
    rejects_df = get_rejects_with_line_numbers(
        spark, str(tmp_path), FEED_SCHEMAS[LOCATIONS]
    )
    actual_df = rejects_df.selectExpr("right(source_file, 5)", "line_no", "line_text")
    expected = [
        (name, *line)
        for name in ("a.csv", "b.csv")
        for line in malformed_lines.items()
        if line[0] > 1
    ]
    assert count_rows_by_value(actual_df) == count_rows_by_value(expected)


def test_large_file_is_restored_as_ordered_part_files(spark):
    lines = [(n, LOCATIONS, "a.csv", n, f"K{n},DE") for n in reversed(range(1, 251))]
    restored_dir = restore_files(
        create_df(spark, lines, FEED_LINES).repartition(5), part_size=100
    )
    part_files = sorted(Path(urlparse(restored_dir).path).rglob("part-*"))
    parts = [file.read_text().splitlines() for file in part_files]
    assert [part[0] for part in parts] == ["cid,cntry"] * 3
    assert [line for part in parts for line in part[1:]] == [
        f"K{n},DE" for n in range(2, 251)
    ]
