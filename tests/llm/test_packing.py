from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import END_ID, create_training_encoder
from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_documents,
    plan_steps,
    plan_windows,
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


def concat_token_ids(
    pieces: list[dict], key_col: str, offset_col: str
) -> dict[int, list[int]]:
    """Concatenate token IDs per ``key_col``, asserting that the pieces are contiguous by ``offset_col``."""
    ids_by_key = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == len(ids_by_key[piece[key_col]])
        ids_by_key[piece[key_col]] += np.frombuffer(piece["ids"], "<u4").tolist()
    return ids_by_key


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 10) | st.integers(1, 200)))
def test_packs_each_token_once_and_fills_all_but_last_window(lengths):
    windows = plan_windows(lengths, (4, 16, 64))
    packed_tokens = [
        (p.document, p.start + n)
        for window in windows
        for p in window.pieces
        for n in range(p.length)
    ]
    assert sorted(packed_tokens) == [
        (document, n) for document, length in enumerate(lengths) for n in range(length)
    ]
    assert all(window.room == 0 for window in windows[:-1]) and all(
        window.room >= 0 for window in windows
    )


def test_buckets_documents_by_length_and_fills_long_windows_with_short_documents():
    windows = plan_windows([13, 3, 4, 2, 2, 16], (4, 16))
    layout = [
        (window.context, sorted(piece.document for piece in window.pieces))
        for window in windows
    ]
    assert sorted(layout) == [(4, [2]), (4, [3, 4]), (16, [0, 1]), (16, [5])]


def test_steps_balance_attention_cost_across_ranks(chance):
    windows = plan_windows(
        [int(chance.lognormvariate(6.5, 1.2)) + 1 for _ in range(3000)],
        (256, 1024, 4096),
    )
    steps = list(plan_steps(windows, 8))
    assert all(len({window.context for window in step}) == 1 for step in steps)
    assert sum(len(step) < 8 for step in steps) <= 3
    synchronized_cost = sum(
        len(step) * max(window.attention_cost for window in step) for step in steps
    )
    assert synchronized_cost < 1.02 * sum(window.attention_cost for window in windows)


def test_pieces_and_sequences_preserve_token_ids(spark, chance):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(chance, 20_000),
        *(generate_text(chance, chance.randint(1, 300)) for _ in range(150)),
    ]

    def pack(rows, num_partitions):
        documents_df = table(spark, rows, DOCUMENTS_SCHEMA, num_partitions)
        return pack_documents(
            documents_df, create_training_encoder(), (64, 512), shard_bytes=50_000
        )

    packed_df = pack(enumerate(texts), 3)
    pieces = packed_df.toArrow().to_pylist()
    assert concat_token_ids(pieces, "doc_id", "start") == dict(
        enumerate(reference_token_ids(texts))
    )
    ids_by_sequence = concat_token_ids(pieces, "sequence_id", "offset")
    sequences = assemble_sequences(packed_df, pad_id=7).collect()
    assert (
        len({(row.step_id, row.rank) for row in sequences})
        == len(sequences)
        == len(ids_by_sequence)
    )
    for row in sequences:
        padding = [7] * (row.context - sum(row.piece_lengths))
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == ids_by_sequence[row.sequence_id] + padding
        )
    assert count_rows_by_value(
        pack(reversed(list(enumerate(texts))), 5)
    ) == count_rows_by_value(packed_df)


def test_packs_oversized_shard_of_duplicate_rows(spark):
    documents_df = table(spark, [(None, None)] * 1000, DOCUMENTS_SCHEMA)
    pieces = (
        pack_documents(documents_df, create_training_encoder(), (8,), shard_bytes=2000)
        .toArrow()
        .to_pylist()
    )
    assert (
        sum(concat_token_ids(pieces, "sequence_id", "offset").values(), [])
        == [END_ID] * 1000
    )


def test_empty_input_returns_no_pieces(spark):
    assert not collect_rows(
        pack_documents(table(spark, [], DOCUMENTS_SCHEMA), create_training_encoder())
    )


def test_packed_pieces_query_has_minimal_padding_and_one_shuffle(spark, snapshot):
    rows = read_rows(snapshot, "documents")
    ids_by_doc = dict(
        zip(
            (row["doc_id"] for row in rows),
            reference_token_ids(row["text"] for row in rows),
        )
    )
    packed_df = queries.packed_pieces(spark, snapshot)
    pieces = packed_df.toPandas()
    for piece in pieces.itertuples():
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
    assert pieces.length.sum() == sum(map(len, ids_by_doc.values()))
    assert pieces.groupby("sequence_id").context.first().sum() == pytest.approx(
        pieces.length.sum(), abs=4096
    )
    assert get_executed_plan(packed_df).count("Exchange") == 1
