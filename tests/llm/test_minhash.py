from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.common.arrays import splitmix64
from tallyhouse.llm.minhash import dedup
from tallyhouse.llm.minhash.bags import Bags, build_shingle_bags, compute_signatures
from tallyhouse.llm.minhash.dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    reference_connected_components,
    table,
)
from tests.support import count_rows_by_value, collect_rows


def jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection_size = sum(
        min(left[key], right[key]) for key in left.keys() & right.keys()
    )
    return intersection_size / (left.total() + right.total() - intersection_size)


def brute_force_dedup(rows):
    def count_shingles(text):
        words = (text or "").lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, bag_a), (id_b, bag_b) in combinations(bags, 2)
        if jaccard_similarity(bag_a, bag_b) >= 0.8
    ]
    return [
        (doc_id, root, doc_id == root)
        for doc_id, root in reference_connected_components(dict(bags), edges).items()
    ]


def apply_random_edits(rng, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 10}),
        ({1: 1000, 2: 1}, {1: 700, 2: 90}),
        ({1: 3, 2: 5, 3: 6}, {1: 4, 2: 5, 4: 2}),
        (dict.fromkeys(range(9000), 1), dict.fromkeys(range(1000, 10_000), 1)),
        ({1: 2}, {2: 2}),
    ],
)
def test_signature_match_rate_approximates_jaccard_similarity(one, other):
    bag_indices = np.repeat([0, 1], [len(one), len(other)])
    elements = splitmix64(np.array([*one, *other], np.uint64))
    signature_a, signature_b = compute_signatures(
        Bags(2, bag_indices, elements, np.array([*one.values(), *other.values()])),
        16_384,
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        jaccard_similarity(Counter(one), Counter(other)), abs=0.015
    )


def test_signatures_are_independent_of_batching(chance):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            "word " * 500,
            *(generate_text(chance, 10**exponent) for exponent in range(5)),
        ]
    )
    unbatched_signatures = [
        compute_signatures(build_shingle_bags(texts[n : n + 1], 5), 192)[0]
        for n in range(len(texts))
    ]
    assert (
        compute_signatures(build_shingle_bags(texts, 5), 192) == unbatched_signatures
    ).all()


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("block_bytes", [60_000, 4 << 20])
def test_groups_match_brute_force(spark, chance, block_bytes):
    base_text = generate_text(chance, 200)
    shared_prefix = generate_text(chance, 100)
    edit_chain = [generate_text(chance, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(chance, edit_chain[-1], 3))
    texts = [
        *edit_chain,
        *[base_text] * 40,
        *(
            apply_random_edits(chance, base_text, chance.randint(1, 7))
            for _ in range(120)
        ),
        *(
            f"{shared_prefix} {generate_text(chance, chance.randint(5, 60))}"
            for _ in range(80)
        ),
        *("one two three " * repeats for repeats in (10, 12, 30, 100, 110)),
        *(generate_text(chance, 80) for _ in range(40)),
    ]
    chance.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        table(spark, enumerate(texts), DOCUMENTS_SCHEMA),
        MinHashConfig(block_bytes=block_bytes),
    )
    assert count_rows_by_value(groups_df) == count_rows_by_value(
        brute_force_dedup(enumerate(texts))
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many texts each step assigns to comparison tiles."""
    original_build_tiles = dedup._meeting_tiles
    row_counts = []

    def spy_build_tiles(*args):
        tiles_df = original_build_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(dedup, "_meeting_tiles", spy_build_tiles)
    return row_counts


def test_scales_linearly_for_texts_with_shared_prefix(spark, chance, compared):
    shared_prefix = generate_text(chance, 140)
    texts = [f"{shared_prefix} {generate_text(chance, 60)}" for _ in range(2000)]
    texts += [apply_random_edits(chance, text, 2) for text in texts[:500]]
    groups_df = find_near_duplicate_groups(
        table(spark, enumerate(texts), DOCUMENTS_SCHEMA),
        MinHashConfig(block_bytes=100_000),
    )
    assert count_rows_by_value(groups_df) == count_rows_by_value(
        (n, n % 2000, n < 2000) for n in range(2500)
    )
    assert sum(compared) < 6 * len(texts)


def test_scales_linearly_for_large_near_duplicate_group(spark, chance, compared):
    base_text = generate_text(chance, 200)
    rows = [
        (0, apply_random_edits(chance, base_text, 6)),
        *((n, apply_random_edits(chance, base_text, 1)) for n in range(1, 3000)),
    ]
    groups_df = find_near_duplicate_groups(
        table(spark, rows, DOCUMENTS_SCHEMA), MinHashConfig(block_bytes=200_000)
    )
    assert count_rows_by_value(groups_df.select("group_id")) == {(0,): 1, (1,): 2999}
    assert sum(compared) < 6 * len(rows)


def test_scales_linearly_when_variants_match_only_the_original(spark, chance, compared):
    texts = [generate_text(chance, 200)]
    texts += [apply_random_edits(chance, texts[0], 3) for _ in range(2000)]
    chance.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        table(spark, enumerate(texts), DOCUMENTS_SCHEMA),
        MinHashConfig(block_bytes=200_000),
    )
    assert count_rows_by_value(groups_df.select("group_id")) == {(0,): len(texts)}
    assert sum(compared) < 6 * len(texts)


def test_handles_edge_case_rows(spark, chance):
    long_text = generate_text(chance, 100_000)
    short_text = "a b c d e f g h"
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "A ",
                long_text,
                apply_random_edits(chance, long_text, 50),
                long_text[:1000],
                short_text,
                f"{short_text} i",
            ]
        )
    ]
    rows += [
        (None, "a"),
        (None, None),
        rows[3],
        rows[9],
        (30, "x y"),
        (30, "y z"),
        (31, "x y"),
        (32, "Y z"),
    ]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA)
    expected = brute_force_dedup(rows)
    assert count_rows_by_value(
        find_near_duplicate_groups(documents_df)
    ) == count_rows_by_value(expected)
    assert (14, 13, False) in expected

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert count_rows_by_value(deduplicated_df.select("doc_id")) == count_rows_by_value(
        [
            (None,),
            (None,),
            *((doc_id,) for doc_id, _, is_canonical in expected if is_canonical),
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert not collect_rows(
        find_near_duplicate_groups(table(spark, [], DOCUMENTS_SCHEMA))
    )


def test_query_matches_brute_force(spark, small_snapshot):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_snapshot, "documents")
    ]
    assert count_rows_by_value(
        queries.text_duplicates(spark, small_snapshot)
    ) == count_rows_by_value(brute_force_dedup(rows))
