"""Helpers for the vector operators' inputs (``vec_id``, ``embedding``) and reproducible dot products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ELEMENTS_PER_BATCH = 1 << 18


def deduplicate_vectors(embeddings_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop null ids and deduplicate by ``vec_id``, keeping the row that sorts highest."""
    max_row = F.max(F.struct("embedding", *extra_columns)).alias("row")
    non_null_df = embeddings_df.where(F.isnotnull("vec_id"))
    return (
        non_null_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(max_row)
        .select("vec_id", "row.*")
    )


def is_valid_embedding() -> Column:
    """Return whether ``embedding`` is non-null, non-zero and has only finite components."""
    all_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return F.coalesce(
        all_finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the row-wise dot products of ``left[left_idx]`` and ``right[right_idx]``.

    Unlike matrix multiplication, rounding does not depend on a pair's position, so ties are preserved.
    """
    products = np.empty(len(left_idx))
    batch_size = max(1, _ELEMENTS_PER_BATCH // left.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_idx[batch]] * right[right_idx[batch]]).sum(axis=1)
    return products
