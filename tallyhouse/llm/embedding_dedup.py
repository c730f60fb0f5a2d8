"""Near-duplicate detection for embeddings, using an int8 pre-filter and double-precision verification.

Each unit vector ``u`` is quantised to ``scale * codes`` with int8 codes, and the norm ``e`` of the
quantisation error is stored. By the Cauchy-Schwarz inequality, the dot product of two quantised vectors
is off by at most ``e1 + e2 + e1 * e2``. Only pairs that can reach the threshold within this bound are
recomputed at full precision, so the result is identical to an all-pairs comparison in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import to_matrix
from tallyhouse.llm.common.joins import attach, fingerprint
from tallyhouse.llm.common.tasks import map_groups
from tallyhouse.llm.common.tiles import (
    TILE_KEYS,
    replicate_to_tiles,
    union_components,
    split_tile,
)
from tallyhouse.llm.common.vectors import (
    is_valid_embedding,
    paired_dot_products,
    normalize_rows,
    deduplicate_vectors,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.scratch import materialize

_MAX_QUANTISED_VALUE = 127
_STRIP_ROWS = 256

# Above this many dimensions, blocks get proportionally fewer rows to keep their memory bounded.
_BLOCK_WIDTH = 256

# Well above any double-precision rounding error in an error bound or a cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scale * codes``, with an L2 error of at most ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    def take(self, indices: np.ndarray) -> QuantisedVectors:
        return QuantisedVectors(*(array[indices] for array in self))


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    normalized = normalize_rows(vectors)
    scale = np.abs(normalized).max(axis=1) / _MAX_QUANTISED_VALUE
    codes = np.rint(normalized / scale[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes,
        scale,
        np.linalg.norm(normalized - codes * scale[:, None], axis=1)
        + _ROUNDING_TOLERANCE,
    )


def _dot_product_error_bound(
    left_error: np.ndarray, right_error: np.ndarray
) -> np.ndarray:
    return left_error + right_error + left_error * right_error


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (row, column) indices of all pairs whose cosine may reach ``threshold``."""
    # BLAS only multiplies floats. These integer sums are exact in float32 up to 2 ** 24, else use float64.
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    transposed = right.codes.T.astype(dtype)
    # A per-row cutoff, based on the largest error and scale of any column, prunes most pairs early.
    min_estimate = threshold - _dot_product_error_bound(left.error, right.error.max())
    cutoffs = np.where(
        min_estimate > 0,
        np.floor(min_estimate / (left.scale * right.scale.max())),
        -np.inf,
    ).astype(dtype)
    for start in range(0, len(cutoffs), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        products = left.codes[strip].astype(dtype) @ transposed
        flat_indices = np.flatnonzero(products >= cutoffs[strip, None])
        rows = start + flat_indices // products.shape[1]
        columns = flat_indices % products.shape[1]
        estimate = (
            products.ravel()[flat_indices] * left.scale[rows] * right.scale[columns]
        )
        is_candidate = (
            estimate + _dot_product_error_bound(left.error[rows], right.error[columns])
            >= threshold
        )
        yield rows[is_candidate], columns[is_candidate]


def _find_tile_edges(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the tile's row pairs whose cosine reaches ``threshold``, each pair once."""
    left, right = split_tile(tile)
    if not (len(left) and len(right)):
        return
    vectors = to_matrix(tile["embedding"])
    # Scaling by a power of two prevents overflow and leaves the cosine similarity exactly the same.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = (vectors * vectors).sum(axis=1)
    quantised = quantise(vectors)
    for rows, columns in find_candidate_pairs(
        quantised.take(left), quantised.take(right), threshold
    ):
        src, dst = left[rows], right[columns]
        if left[0] == right[0]:
            src = src[rows < columns]
            dst = dst[rows < columns]
        cosines = paired_dot_products(vectors, vectors, src, dst) / np.sqrt(
            squared_norms[src] * squared_norms[dst]
        )
        yield src[cosines >= threshold], dst[cosines >= threshold]


def count_blocks_per_group(vectors_df: DataFrame, block_rows: int) -> DataFrame:
    """Count the ``blocks`` per ``family``, given that a tile pads every vector to the longest one."""
    width = F.greatest(F.max(F.size("embedding")), F.lit(_BLOCK_WIDTH))
    num_blocks = F.ceil(F.count("*") * width / (block_rows * _BLOCK_WIDTH))
    return vectors_df.groupBy("family").agg(num_blocks.alias("blocks"))


def _link_distinct_vectors(
    distinct_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each matched vector's degree (``links``, counting copies) and component ``root`` per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        degrees = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for src, dst in _find_tile_edges(tile, threshold):
            np.add.at(degrees, src, copy_counts[dst])
            np.add.at(degrees, dst, copy_counts[src])
            union_components(roots, src, dst)
        return pa.table({"vec_id": ids, "links": degrees, "root": ids[roots]}).filter(
            degrees > 0
        )

    block_counts_df = count_blocks_per_group(distinct_df, block_rows)
    joined_df = attach(
        distinct_df.select("family", "vec_id", "copies", "embedding"),
        block_counts_df,
        "family",
    )
    tiles_df = replicate_to_tiles(
        joined_df, F.pmod(F.xxhash64("vec_id"), "blocks"), F.col("blocks")
    )
    return map_groups(
        tiles_df,
        ["family", *TILE_KEYS],
        compare_tile,
        "vec_id long, links long, root long",
    )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, threshold: float = 0.93, block_rows: int = 8192
) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``) within each ``label`` by cosine similarity.

    Two vectors match if their similarity is at least ``threshold``. Returns each vector's number of
    matches (``n_links``), the smallest id in its connected component (``component_id``), and whether
    that is its own id (``kept``). Exact duplicates are compared only once. Each label is partitioned
    into tiles of two blocks of about ``block_rows`` vectors, or fewer for high-dimensional vectors.

    A vector never matches if its label is null, or if it is null, zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows with a null id are dropped, duplicate ids keep
    the row that sorts highest, and other columns are ignored.
    """
    is_comparable = is_valid_embedding() & F.isnotnull("label")
    vectors_df = materialize(
        deduplicate_vectors(embeddings_df, "label").select(
            "vec_id",
            "embedding",
            fingerprint("label").alias("family"),
            F.when(is_comparable, fingerprint("label", "embedding")).alias("content"),
        )
    )
    distinct_df = materialize(
        vectors_df.dropna(subset="content")
        .groupBy("family", "content", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    matches_df = materialize(_link_distinct_vectors(distinct_df, threshold, block_rows))
    components_df = connected_components(
        matches_df.select("vec_id", "root")
    ).withColumnRenamed("node", "vec_id")
    duplicates_df = (
        distinct_df.join(
            matches_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(components_df, "vec_id", "left")
        .select(
            "content",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
        .where(F.col("n_links") > 0)
    )
    component_id = F.coalesce("component", "vec_id")
    return attach(
        vectors_df.select("vec_id", "content"), duplicates_df, "content"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )
