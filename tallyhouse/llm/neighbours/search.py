"""Approximate maximum inner product search over windows along Hilbert curves.

Candidates and queries are range-partitioned and sorted together along each curve. Each query is compared
with the candidates in a window around its position, and the top matches from all curves are merged.
The required window size depends on the data: small when the intrinsic dimensionality is low, and most
of the table when the vectors are spread evenly over many dimensions. It is therefore calibrated on a sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import to_matrix
from tallyhouse.llm.common.joins import bounded_sample, fingerprint
from tallyhouse.llm.common.tasks import Batches, map_batches, map_groups
from tallyhouse.llm.common.vectors import is_valid_embedding, deduplicate_vectors
from tallyhouse.llm.neighbours.curves import HilbertCurves
from tallyhouse.llm.neighbours.ranking import (
    SHORTLIST_SCHEMA,
    Matches,
    top_k_matches,
    merge_shortlists,
    rank,
)
from tallyhouse.operators.ordering import running_share
from tallyhouse.operators.skew import look_up
from tallyhouse.sources.scratch import materialize

# A task holds two blocks. These limits cap each at about 8 MB of doubles and keep task time to seconds.
_MAX_BLOCK_ELEMENTS = 1 << 20
_MAX_BLOCK_ROWS = 1 << 14

# Windows are rounded up to whole blocks. With this many blocks per side, the overhead is one eighth.
_BLOCKS_PER_WINDOW = 4


def choose_block_size(window: int, dim: int, least: int) -> int:
    """Return the rows per block. Blocks grow with the window, as a vector is shuffled once per block it joins."""
    return max(
        least,
        min(window // _BLOCKS_PER_WINDOW, _MAX_BLOCK_ELEMENTS // dim, _MAX_BLOCK_ROWS),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    return (
        deduplicate_vectors(embeddings)
        .where(is_valid_embedding())
        .withColumn("content", fingerprint("embedding"))
    )


def _keyed(
    vectors: DataFrame, dim: int, key_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def compute_keys(batches: Batches) -> Batches:
        for batch in batches:
            for curve, keys in enumerate(key_fn(to_matrix(batch["embedding"], dim)).T):
                curve_ids = np.full(len(keys), curve)
                yield pa.record_batch(
                    {"vec_id": batch["vec_id"], "curve": curve_ids, "key": keys}
                )

    return map_batches(
        vectors.select("vec_id", "embedding"),
        compute_keys,
        "vec_id long, curve long, key long",
    )


@dataclass(frozen=True)
class CurveIndex:
    """An index of candidates and distinct query vectors (*probes*) by their positions on each curve.

    In ``places``, ``offered`` marks candidate rows, ``position`` is the number of preceding candidates on the
    row's curve, and ``turn`` is the running count of probes. ``shortlist`` is the number of matches per probe.
    """

    candidates: DataFrame
    probes: DataFrame
    places: DataFrame
    size: int
    width: int
    shortlist: int

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        probes: DataFrame,
        shortlist_size: int,
        num_curves: int,
        seed: int,
    ) -> CurveIndex:
        norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        num_candidates, dim, max_norm = candidates.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        dim = max(dim or 1, probes.agg(F.max(F.size("embedding"))).first()[0] or 1)
        curves = HilbertCurves(num_curves, dim, max_norm or 1.0, seed)
        keyed = _keyed(candidates, dim, curves.candidate_keys).withColumn(
            "offered", F.lit(1)
        )
        keyed = keyed.union(
            _keyed(probes, dim, curves.query_keys).withColumn("offered", F.lit(0))
        )
        ordered = running_share(
            materialize(keyed), ["curve", "key", "offered", "vec_id"], "offered"
        )
        positions = ordered.select(
            "vec_id",
            "curve",
            F.col("offered").cast("boolean"),
            (
                F.col("running_total")
                - F.col("offered")
                - F.col("curve") * num_candidates
            ).alias("position"),
            (F.col("rank") - F.col("running_total")).alias("turn"),
        )
        return cls(
            candidates,
            probes,
            materialize(positions),
            num_candidates,
            dim,
            shortlist_size,
        )

    def window_for(self, recall: float, sampled_queries: int) -> int:
        """Return the window half-width at which a sample of queries reaches the target ``recall``."""
        sample = bounded_sample(self.probes, "vec_id", sampled_queries).toArrow()
        if not len(sample):
            return 0
        ground_truth = self._brute_force(sample).select(
            "probe", F.explode("ids").alias("vec_id")
        )
        probe_positions = self.places.where(~F.col("offered")).select(
            F.col("vec_id").alias("probe"), "curve", F.col("position").alias("origin")
        )
        distances = (
            ground_truth.where(F.col("probe") != F.col("vec_id"))
            .join(probe_positions, "probe")
            .join(self.places.where("offered"), ["vec_id", "curve"])
            .groupBy("probe", "vec_id")
            .agg(F.min(F.abs(F.col("position") - F.col("origin"))).alias("distance"))
        )
        sorted_distances = np.sort(
            distances.select("distance").toArrow()["distance"].to_numpy()
        )
        return int(
            sorted_distances[: math.ceil(recall * len(sorted_distances))].max(initial=0)
        )

    def search(self, window: int, block_rows: int) -> DataFrame:
        """Return each probe's shortlist from the candidate blocks that overlap its windows.

        A block has at least ``block_rows`` candidates. Each task compares one block with at most as many
        probes as the block size, however skewed the queries are.
        """
        dim, shortlist_size = self.width, self.shortlist
        block_rows = choose_block_size(window, dim, max(block_rows, shortlist_size))

        def get_block_index(position: Column) -> Column:
            """Map a position to its block. The last block absorbs the remainder so each can fill a shortlist."""
            last_block = F.lit(self.size // block_rows - 1)
            return F.greatest(
                F.least(F.floor(position / block_rows), last_block), F.lit(0)
            )

        def rank_tile(tile: pa.Table) -> pa.Table:
            ids = tile["vec_id"].to_numpy()
            is_candidate = tile["offered"].to_numpy()
            vectors = to_matrix(tile["embedding"], dim)
            matches = rank(
                ids[~is_candidate],
                vectors[~is_candidate],
                ids[is_candidate],
                vectors[is_candidate],
                shortlist_size,
            )
            return pa.table(matches.shortlists())

        position = F.col("position")
        tile_keys = ["curve", "block", "shift"]
        blocks = F.explode(
            F.sequence(
                get_block_index(position - window), get_block_index(position + window)
            )
        )
        probe_positions = self.places.where(~F.col("offered") & F.lit(self.size > 0))
        probe_positions = probe_positions.withColumn(
            "shift", F.floor(F.col("turn") / block_rows)
        )
        tiles = materialize(
            probe_positions.withColumn("block", blocks).select(tile_keys).distinct()
        )
        queries = probe_positions.join(self.probes, "vec_id").withColumn(
            "block", blocks
        )
        candidates = self.places.where("offered").join(self.candidates, "vec_id")
        candidates = candidates.withColumn("block", get_block_index(position)).join(
            tiles, ["curve", "block"]
        )
        columns = [*tile_keys, "offered", "vec_id", "embedding"]
        shortlists = map_groups(
            queries.select(columns).union(candidates.select(columns)),
            tile_keys,
            rank_tile,
            SHORTLIST_SCHEMA,
        )
        return merge_shortlists(shortlists, shortlist_size)

    def _brute_force(self, sample: pa.Table) -> DataFrame:
        dim, shortlist_size = self.width, self.shortlist
        probe_ids = sample["vec_id"].to_numpy()
        queries = to_matrix(sample["embedding"], dim)

        def scan_partition(batches: Batches) -> Batches:
            top_matches = Matches()
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                vectors = to_matrix(batch["embedding"], dim)
                top_matches = top_k_matches(
                    shortlist_size,
                    top_matches,
                    rank(probe_ids, queries, ids, vectors, shortlist_size),
                )
            yield top_matches.shortlists()

        return merge_shortlists(
            map_batches(self.candidates, scan_partition, SHORTLIST_SCHEMA),
            shortlist_size,
        )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    num_curves: int = 4,
    sampled_queries: int = 256,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` candidates by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and the exact ``score``; ties go to the smaller id. The window is the smallest that reaches ``recall``
    on up to ``sampled_queries`` queries, measured against brute-force results. ``window_share`` is the
    fraction of the candidates that one window covers.

    Vectors that are null, zero or contain a null or non-finite element are excluded, and shorter vectors
    are zero-padded. Rows with a null id are dropped, duplicate ids keep the greatest embedding, and
    other columns are ignored. If there are fewer than ``k`` candidates, all are returned.
    """
    # Keep k + 1, since a query may match itself. Further duplicates of a vector would lose every tie, so drop them.
    shortlist_size = k + 1
    duplicate_rank = F.row_number().over(
        Window.partitionBy("content").orderBy("vec_id")
    )
    candidate_vectors = (
        _prepare_vectors(candidates)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= shortlist_size)
    )
    candidate_vectors = materialize(candidate_vectors.select("vec_id", "embedding"))
    query_vectors = materialize(_prepare_vectors(queries))
    probes = materialize(
        query_vectors.groupBy("content", "embedding").agg(
            F.min("vec_id").alias("vec_id")
        )
    )

    index = CurveIndex.build(
        candidate_vectors, probes, shortlist_size, num_curves, seed
    )
    window = index.window_for(recall, sampled_queries)
    probe_fingerprints = probes.select(F.col("vec_id").alias("probe"), "content")
    shortlists = index.search(window, block_rows).join(probe_fingerprints, "probe")

    query_fingerprints = query_vectors.select(
        F.col("vec_id").alias("query_id"), "content"
    )
    non_self_matches = F.filter(
        F.arrays_zip("ids", "scores"), lambda match: match["ids"] != F.col("query_id")
    )
    ranked = look_up(query_fingerprints, {"content": materialize(shortlists)}).select(
        "query_id",
        F.posexplode(F.slice(non_self_matches, 1, k)).alias("place", "match"),
    )
    return ranked.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("match.ids").alias("vec_id"),
        F.col("match.scores").alias("score"),
        F.lit(min(1.0, (2 * window + 1) / max(index.size, 1))).alias("window_share"),
    )
