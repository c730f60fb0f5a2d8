"""Tiled all-pairs comparison within arbitrarily large groups, using tasks of bounded size.

Each group is partitioned into numbered blocks, and each pair of blocks forms one *tile*. A tile
compares its rows in memory and emits a spanning forest of the edges it finds instead of every pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("low_block", "high_block")


def replicate_to_tiles(df: DataFrame, block: Column, partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with the first ``partners`` blocks."""
    replicated_df = df.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), partners - 1))
    )
    tile_coords = F.least("block", "partner"), F.greatest("block", "partner")
    return replicated_df.withColumns(dict(zip(TILE_KEYS, tile_coords))).drop("partner")


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for a diagonal tile."""
    block_ids = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(block_ids == tile[key][0].as_py()) for key in TILE_KEYS
    )
    return low_rows, high_rows


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components connected by the ``src``-``dst`` edges in place (union-find).

    ``roots`` must map each node to the smallest node in its component. This invariant is preserved.
    """
    while len(src):
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
