from __future__ import annotations

import duckdb
import numpy as np
import pytest

from tallyhouse.definitions import sql_definition
from tallyhouse.llm import queries
from tallyhouse.llm.embedding_dedup import (
    count_blocks_per_group,
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    read_rows,
    reference_connected_components,
    table,
    write_table,
)
from tests.support import count_rows_by_value, collect_rows


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def brute_force_dedup(rows, threshold=0.93):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    adjacency = (
        (cosine_similarity_matrix(vectors) >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def generate_clustered_vectors(num_vectors: int, dim: int) -> np.ndarray:
    """Generate vectors with widely varying norms and many pairwise cosine similarities near 0.93."""
    rng = np.random.default_rng(dim)
    centroids = rng.standard_normal((12, dim))
    vectors = centroids[rng.integers(0, 12, num_vectors)] + 0.33 * rng.standard_normal(
        (num_vectors, dim)
    )
    return (
        (vectors * 10.0 ** rng.integers(-15, 15, (num_vectors, 1)))
        .astype(np.float32)
        .astype(float)
    )


@pytest.mark.parametrize("width", [2, 64, 1100])
@pytest.mark.parametrize("threshold", [-0.2, 0.0, 0.9, 0.999])
def test_candidate_pairs_include_all_matches_and_exclude_distant_pairs(
    width, threshold
):
    vectors = generate_clustered_vectors(600, width)
    is_candidate = np.zeros((600, 600), bool)
    quantised = quantise(vectors)
    similarities = cosine_similarity_matrix(vectors)
    for rows, columns in find_candidate_pairs(quantised, quantised, threshold):
        is_candidate[rows, columns] = True
    assert quantised.codes.dtype == np.int8
    assert is_candidate[similarities >= threshold].all()
    assert similarities[is_candidate].min() > threshold - 0.05


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("block_rows", [40, 8192])
def test_edge_counts_and_components_match_brute_force(spark, block_rows):
    vectors = generate_clustered_vectors(600, 32)
    vectors[::3] = vectors[1]
    rows = [
        (n - 7, vector, int(n % 5 == 0)) for n, vector in enumerate(vectors.tolist())
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), block_rows=block_rows
    )
    assert count_rows_by_value(result_df) == count_rows_by_value(
        brute_force_dedup(rows)
    )


def test_high_dimensional_vectors_use_smaller_blocks_and_match_brute_force(spark):
    high_dim_rows = [
        (n, vector, 1)
        for n, vector in enumerate(generate_clustered_vectors(100, 1024).tolist())
    ]
    low_dim_rows = [(100 + n, [1.0, float(n)], 2) for n in range(100)]
    vectors_df = table(
        spark, high_dim_rows + low_dim_rows, EMBEDDINGS_SCHEMA
    ).withColumnRenamed("label", "family")
    assert count_rows_by_value(
        count_blocks_per_group(vectors_df, block_rows=50)
    ) == count_rows_by_value([(1, 8), (2, 2)])
    result_df = find_near_duplicate_vectors(
        table(spark, high_dim_rows, EMBEDDINGS_SCHEMA), block_rows=50
    )
    assert count_rows_by_value(result_df) == count_rows_by_value(
        brute_force_dedup(high_dim_rows)
    )


def test_transitive_matches_form_single_component(spark):
    rows = [(n * 7 % 17, [np.cos(0.3 * n), np.sin(0.3 * n)], 1) for n in range(17)]
    assert count_rows_by_value(
        find_near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), block_rows=3)
    ) == count_rows_by_value(brute_force_dedup(rows))


def test_invalid_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (12, [1.0], None),
        (13, [1.0], None),
    ]
    rows += [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (20, [-1.0, 0.0], 1),
        (21, [3e38], 1),
        (None, [1.0], 1),
    ]
    expected = [(n, 0, n, True) for n in range(14)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert count_rows_by_value(
        find_near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA))
    ) == count_rows_by_value(expected)


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA))
    )


def test_query_matches_brute_force(spark, snapshot):
    rows = [tuple(row.values()) for row in read_rows(snapshot, "embeddings")]
    assert count_rows_by_value(
        queries.embedding_duplicates(spark, snapshot)
    ) == count_rows_by_value(brute_force_dedup(rows))


def test_query_matches_sql_definition(spark, tmp_path):
    vectors = [
        *generate_clustered_vectors(300, 32).tolist(),
        None,
        [0.0] * 32,
        [None, *[1.0] * 31],
    ] * 2
    folder = write_table(
        tmp_path,
        "embeddings",
        [(n, v, n % 3 or None) for n, v in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(sql_definition("embedding_duplicates")).to_arrow_table()
    assert count_rows_by_value(
        queries.embedding_duplicates(spark, folder)
    ) == count_rows_by_value(expected)
