from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import create_training_encoder
from tallyhouse.llm.token_store import (
    TokenLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    table,
    reference_token_ids,
)
from tests.support import count_rows_by_value, get_executed_plan, collect_rows


def expected_rows(rows) -> list[tuple]:
    ids_per_doc = reference_token_ids(text for _, text in rows)
    starts = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(rows, starts, ids_per_doc)
    ]


def count_scanned_rows(df) -> int:
    """Execute ``df`` and return the number of rows output by the documents scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.longMetric("numOutputRows").value()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, 100) for _ in range(2000)),
    ]
    return [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((3 * n, text) for n, text in enumerate(texts)),
    ]


@pytest.fixture
def store(spark, rows, tmp_path, many_partitions):
    def write_store(encoding="dictionary"):
        layout = TokenLayout(
            encoding, row_group_bytes=20_000, page_bytes=2_000, page_rows=16
        )
        write_tokens(
            table(spark, rows, DOCUMENTS_SCHEMA),
            str(tmp_path),
            create_training_encoder(),
            layout,
        )
        return str(tmp_path)

    return write_store


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_token_ids_in_order_with_configured_layout(
    spark, rows, store, tmp_path, encoding, stored_as
):
    assert collect_rows(
        read_tokens(spark, store(encoding)).orderBy("start")
    ) == expected_rows(rows)
    files = [
        pq.ParquetFile(path) for path in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    assert [ids for file in files for ids in file.read()["ids"].to_pylist()] == [
        row[3] for row in expected_rows(rows)
    ]
    column_chunks = [
        file.metadata.row_group(n).column(5)
        for file in files
        for n in range(file.num_row_groups)
    ]
    assert len(column_chunks) > len(files) > 1
    assert all(
        chunk.has_offset_index and chunk.has_column_index for chunk in column_chunks
    )
    assert all(stored_as in chunk.encodings for chunk in column_chunks)


def test_reads_return_requested_range_with_pushdown_and_column_pruning(
    spark, rows, store, configure
):
    store_dir = store()
    all_tokens = [token for row in expected_rows(rows) for token in row[3]]
    for start, stop in [
        (0, 1),
        (150_000, 400_000),
        (len(all_tokens) - 3, 10**12),
        (7, 7),
        (10**9, 10**10),
    ]:
        range_rows = collect_rows(
            read_token_range(spark, store_dir, start, stop).orderBy("start")
        )
        assert [token for row in range_rows for token in row[3]] == all_tokens[
            start:stop
        ]

    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        0
        < count_scanned_rows(read_tokens(spark, store_dir).where("doc_id = 3000"))
        <= 32
    )
    assert (
        0
        < count_scanned_rows(read_token_range(spark, store_dir, 300_000, 300_100))
        <= 64
    )
    assert "ids:" not in get_executed_plan(
        read_tokens(spark, store_dir).select("doc_id", "n_tokens")
    )


def test_empty_input_writes_empty_store_and_overwrite_fails(spark, tmp_path):
    write_tokens(
        table(spark, [], DOCUMENTS_SCHEMA), str(tmp_path), create_training_encoder()
    )
    assert not collect_rows(read_tokens(spark, str(tmp_path)))
    with pytest.raises(Exception, match="already exists"):
        write_tokens(
            table(spark, [], DOCUMENTS_SCHEMA), str(tmp_path), create_training_encoder()
        )


def test_stored_tokens_query_round_trips_all_documents(spark, snapshot):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(snapshot, "documents")
    )
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in expected_rows(rows)
    ]
    assert count_rows_by_value(
        queries.stored_tokens(spark, snapshot)
    ) == count_rows_by_value(expected)
