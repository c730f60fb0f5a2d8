from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours.curves import hilbert_keys
from tallyhouse.llm.neighbours.search import choose_block_size, find_nearest_neighbours
from tests.llm.support import EMBEDDINGS_SCHEMA, read_rows, table
from tests.support import collect_rows


def compute_recall(results, vectors: np.ndarray, query_stride: int, k: int) -> float:
    """Validate ranks, scores and ordering, then return recall@k against exact nearest neighbours."""
    matches_by_query = defaultdict(list)
    for query_id, *match, _ in sorted(results):
        matches_by_query[query_id].append(match)
    assert list(matches_by_query) == list(range(0, len(vectors), query_stride))
    hits = 0
    for query_id, matches in matches_by_query.items():
        dot_products = (vectors * vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-dot_products, kind="stable")
            if vec_id != query_id
        ]
        ranks, ids, scores = map(list, zip(*matches))
        assert ranks == list(range(1, k + 1))
        assert scores == pytest.approx(dot_products[ids], rel=1e-12)
        assert ids == sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-dot_products[vec_id], vec_id)
        )
        hits += len(set(ids).intersection(exact_ranking[:k]))
    return hits / (k * len(matches_by_query))


def search(spark, vectors: np.ndarray, query_stride: int, **options):
    vectors_df = table(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    return collect_rows(
        find_nearest_neighbours(
            vectors_df.where(f"vec_id % {query_stride} = 0"), vectors_df, **options
        )
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 5), (3, 3), (7, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("window", "width", "rows"),
    [
        (0, 64, 1024),
        (20_000, 64, 5000),
        (10**9, 2, 16_384),
        (10**9, 512, 2048),
        (10**9, 4096, 1024),
    ],
)
def test_block_size_grows_with_window_up_to_limit(window, width, rows):
    assert choose_block_size(window, width, least=1024) == rows


def test_search_window_stays_small_for_low_rank_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((12_000, 4)) @ rng.standard_normal((4, 32))
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    results = search(spark, vectors, 20, k=10, block_rows=64, sampled_queries=100)
    assert compute_recall(results, vectors, 20, 10) >= 0.93
    assert results[0][-1] < 0.02


@pytest.mark.usefixtures("as_at_scale")
def test_meets_recall_target_with_varying_norms_and_many_duplicates(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    vectors[::3] = 4 * vectors[1]
    results = search(spark, vectors, 10, block_rows=100, sampled_queries=100)
    assert compute_recall(results, vectors.astype(float), 10, 20) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (n, vector, None)
        for n, vector in enumerate([*invalid_vectors, [1.0, 2.0], [1.0, 2.0], [-3.0]])
    ]
    rows = table(spark, [*rows, rows[6], (None, [9.0, 9.0], 1)], EMBEDDINGS_SCHEMA)
    assert sorted(
        collect_rows(find_nearest_neighbours(rows, rows).drop("window_share"))
    ) == [
        (6, 1, 7, 5.0),
        (6, 2, 8, -3.0),
        (7, 1, 6, 5.0),
        (7, 2, 8, -3.0),
        (8, 1, 6, -3.0),
        (8, 2, 7, -3.0),
    ]


@pytest.mark.parametrize(("asked", "offered"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_for_empty_input_or_only_self_match(spark, asked, offered):
    input_dfs = [
        table(spark, [(1, [1.0], 0)] * num_rows, EMBEDDINGS_SCHEMA)
        for num_rows in (asked, offered)
    ]
    assert not collect_rows(find_nearest_neighbours(*input_dfs))


def test_query_meets_recall_target(spark, data_root):
    folder = str(data_root / "sf0.1")
    vectors = np.array([row["embedding"] for row in read_rows(folder, "embeddings")])
    assert (
        compute_recall(
            collect_rows(queries.embedding_neighbours(spark, folder)), vectors, 20, 20
        )
        >= 0.9
    )
