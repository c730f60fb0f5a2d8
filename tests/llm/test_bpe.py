from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import codec
from tallyhouse.llm.bpe.merges import MergeRules
from tallyhouse.llm.common.arrays import lengths_to_offsets
from tallyhouse.llm.common.tokens import resolve_tokenizer_path
from tallyhouse.llm.corpus import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, read_rows, table
from tests.support import count_rows_by_value, get_executed_plan, collect_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    " ",
    " ",
    "'s",
    "'",
    "the",
    "42",
    "<",
    "<|endoftext|>",
    "€",
    "!",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def bpe(path):
    return codec.ByteLevelBpe(path)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(symbols, rules):
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], rules[rank][2], *symbols[pos + 2 :]]
    return symbols


def test_merges_leftmost_lowest_rank_pair_first(chance):
    pairs = chance.sample(
        [(left, right) for left in range(7) for right in range(7)], 30
    )
    rules = [(*pair, chance.randrange(8)) for pair in pairs]
    sequences = [
        chance.choices(range(3), k=length)
        for length in [*range(40), 255, 256, 257, 700] * 3
    ]
    ids, offsets = MergeRules(rules).apply(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert [merged.tolist() for merged in np.split(ids, offsets[1:-1])] == [
        reference_bpe_merge(sequence, rules) for sequence in sequences
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(bpe, library, texts):
    encoded = bpe.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        pack_token_ids(library.encode(text).ids) for text in texts
    ]
    assert bpe.decode(encoded).to_pylist() == texts


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_tokenizer(bpe, library, ids):
    assert bpe.decode(pa.array([pack_token_ids(ids)]))[0].as_py() == library.decode(
        ids, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        codec.ByteLevelBpe(resolve_tokenizer_path(WORD_VOCABULARY))


def test_edge_case_rows_round_trip(spark, path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ab" * 100_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "ids", codec.encode("text", path)
    )
    assert count_rows_by_value(
        encoded_df.select("doc_id", "ids", codec.decode("ids", path))
    ) == count_rows_by_value(
        (doc_id, pack_token_ids(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )
    assert not collect_rows(
        table(spark, [], DOCUMENTS_SCHEMA).select(codec.encode("text", path))
    )


def test_query_encodes_each_text_once_without_shuffle(spark, snapshot, library):
    def build_expected_row(row):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    digests_df = queries.bpe_digests(spark, snapshot)
    assert count_rows_by_value(digests_df) == count_rows_by_value(
        map(build_expected_row, read_rows(snapshot, "documents"))
    )
    plan = get_executed_plan(digests_df)
    assert plan.count("Arrow") == 1 and "Exchange" not in plan
