from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.common import joins
from tallyhouse.llm.common.arrays import flatten_bytes
from tallyhouse.llm.common.documents import clean_labels
from tallyhouse.llm.common.tasks import slice_by_bytes, rebatch
from tallyhouse.llm.common.tiles import union_components
from tallyhouse.llm.common.tokens import (
    DocumentEncoder,
    WordCache,
    resolve_tokenizer_path,
)
from tallyhouse.llm.common.words import split_words
from tallyhouse.llm.corpus import BYTE_VOCABULARY, create_training_encoder
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    reference_connected_components,
    reference_token_ids,
)
from tests.support import count_rows_by_value, get_executed_plan, create_df

FRAGMENTS = [*" \n\r\t.,!='<|aZs1\u0301\u0338", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]


def runs(values, offsets) -> list[list]:
    return [chunk.tolist() for chunk in np.split(values, offsets[1:-1])]


def test_flatten_bytes_handles_sliced_array_with_nulls():
    assert runs(*flatten_bytes(pa.array(["skipped", "ab", None, "c"])[1:])) == [
        [97, 98],
        [],
        [99],
    ]


def test_slice_by_bytes_covers_all_values_without_splitting_any():
    assert slice_by_bytes(pa.array(["a" * 1000, "b", None, "c" * 300, "d"]), 500) == [
        slice(0, 1),
        slice(1, 4),
        slice(4, 5),
    ]


def test_rebatch_is_independent_of_input_batch_size(chance):
    arrow_table = pa.table(
        {"text": [generate_text(chance, chance.randint(0, 60)) for _ in range(200)]}
    )
    from_small, from_large = (
        list(rebatch(arrow_table.to_batches(size), "text", 2000)) for size in (7, 200)
    )
    assert from_small == from_large and len(from_small) > 10
    assert pa.Table.from_batches(from_small) == arrow_table


def test_shingles_ignore_case_whitespace_and_adjacent_texts():
    texts = ["a b c d", " B\nC  d ", "b c", None, " ", "b c", "c b"]
    long, spaced, short, null, blank, duplicate, swapped = runs(
        *split_words(pa.array(texts)).shingles(3)
    )
    assert long[1:] == spaced and short == duplicate and null == blank
    assert len({*long, *short, *null, *swapped}) == 5


def test_per_word_encoding_matches_full_text_encoding(chance):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(chance, 50) for _ in range(20))]
    assert runs(
        *create_training_encoder().encode(pa.array(texts))
    ) == reference_token_ids(texts)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = resolve_tokenizer_path(BYTE_VOCABULARY)
    texts = pa.array(["two  words"])
    expected = [*Tokenizer.from_file(path).encode("two  words").ids, 9]
    assert DocumentEncoder(path, 9).encode(texts)[0].tolist() == expected
    with pytest.raises(ValueError, match="word by word"):
        DocumentEncoder(path, 9, by_word=True).encode(texts)


def test_word_cache_retains_frequent_words_on_eviction():
    cache_misses = []

    def fake_encode(words):
        cache_misses.append(words)
        return pa.array([word.upper() for word in words], pa.binary())

    cache = WordCache(fake_encode, capacity=2)
    for words in ("aba", "bc", "abc"):
        assert (
            cache.encode(pa.array(list(words)), np.array([0, len(words)]))[0]
            .as_py()
            .decode()
            == words.upper()
        )
    assert cache_misses == [["a", "b"], ["c"], ["a", "c"]]


def test_union_components_uses_smallest_node_as_root():
    edges = np.random.default_rng(0).integers(0, 300, (250, 2))
    roots = np.arange(300)
    for edge_batch in np.split(edges, 5):
        union_components(roots, *edge_batch.T)
    assert dict(enumerate(roots)) == reference_connected_components(
        range(300), edges.tolist()
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_attach_broadcasts_only_within_row_limit(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    joined_df = joins.attach(
        spark.range(20), spark.range(10).withColumn("found", F.lit(True)), "id"
    )
    assert ("Broadcast" in get_executed_plan(joined_df)) == broadcast
    assert count_rows_by_value(joined_df) == count_rows_by_value(
        (row_id, row_id < 10 or None) for row_id in range(20)
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        count_rows_by_value(joins.bounded_sample(spark.range(0, 5000, 1, n), "id", 100))
        for n in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 100


def test_clean_labels_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert count_rows_by_value(
        clean_labels(create_df(spark, rows, LABELS_SCHEMA))
    ) == count_rows_by_value([(1, 1), (5, 0)])


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_word_splitting_preserves_token_ids(texts):
    assert runs(
        *create_training_encoder().encode(pa.array(texts))
    ) == reference_token_ids(texts)
