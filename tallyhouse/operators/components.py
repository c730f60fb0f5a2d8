"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the iteration count is logarithmic in the length of the longest path. Adjacency lists
are never collected: each step is a per-node minimum and a join. The root of a large component ends
up in all of its edges and skews those joins, so they are salted when the edges are too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.skew import fits_broadcast, look_up
from tallyhouse.sources.scratch import materialize, materialize_with_metric

# Edges traversed per large-star step. More hops mean fewer but slower iterations.
_MAX_HOPS = 3


class _MinNeighbourLookup:
    """Lookup of each node's minimum neighbour with a lower id, joinable on either edge endpoint."""

    def __init__(self, links: DataFrame, salted: bool):
        min_neighbours_df = links.groupBy("high").agg(F.min("low").alias("smallest"))
        self._table = materialize(min_neighbours_df) if salted else min_neighbours_df
        self._salted = salted

    def of(self, links: DataFrame, endpoint_col: str) -> DataFrame:
        lookup_df = self._table.withColumnRenamed("high", endpoint_col)
        if self._salted:
            # Materialize so the next lookup can sample for hot keys without recomputing this join.
            return materialize(look_up(links, {endpoint_col: lookup_df}))
        return join_null_safe(links, lookup_df, [endpoint_col])


def _large_star(links: DataFrame, salted: bool) -> DataFrame:
    """Replace each edge's low endpoint with its minimum neighbour, up to ``_MAX_HOPS`` times."""
    min_neighbours = _MinNeighbourLookup(links, salted)
    for _ in range(_MAX_HOPS):
        links = min_neighbours.of(links, "low").select(
            "high",
            F.coalesce("smallest", "low").alias("low"),
            (F.col("moved") | F.isnotnull("smallest")).alias("moved"),
        )
    return links


def _small_star(links: DataFrame, salted: bool) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other lower neighbours to it."""
    is_min_edge = F.col("low") == F.col("smallest")
    min_neighbours = _MinNeighbourLookup(links, salted)
    return min_neighbours.of(links, "high").select(
        F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("smallest").alias("low"),
        (F.col("moved") | ~is_min_edge).alias("moved"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component`` id.

    The component id is the smallest node in the component. That node has no row of its own.
    """
    src_col, dst_col = edges_df.columns
    links = materialize(
        edges_df.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    changed = True
    while changed:
        salted = not fits_broadcast(links)
        updated_df = _small_star(
            _large_star(links.withColumn("moved", F.lit(False)), salted), salted
        )
        deduplicated_df = updated_df.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        links, changed = materialize_with_metric(deduplicated_df, F.count_if("moved"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
