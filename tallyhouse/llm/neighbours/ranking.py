"""Exact top-k ranking of each query's candidates, and merging of partial rankings.

A *shortlist* row holds a query vector's id (``probe``) and its top ``ids`` and ``scores`` so far.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.common.arrays import (
    find_run_offsets,
    list_array,
    flatten_lists,
    positions_in_runs,
)
from tallyhouse.llm.common.tasks import Batches, map_batches
from tallyhouse.llm.common.vectors import paired_dot_products

SHORTLIST_SCHEMA = "probe long, ids array<long>, scores array<double>"

_PRODUCTS_PER_BATCH = 1 << 19

# Matrix multiplication rounding error, relative to the two vectors' norms, stays far below this.
_ROUNDING_TOLERANCE = 1e-11


class Matches(NamedTuple):
    probes: np.ndarray = np.empty(0, np.int64)
    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    def take(self, indexer: np.ndarray) -> Matches:
        return Matches(*(array[indexer] for array in self))

    def shortlists(self) -> pa.RecordBatch:
        run_offsets = find_run_offsets(self.probes)
        list_columns = {
            "ids": list_array(self.ids, run_offsets),
            "scores": list_array(self.scores, run_offsets),
        }
        return pa.record_batch({"probe": self.probes[run_offsets[:-1]], **list_columns})


def top_k_matches(k: int, *partial_matches: Matches) -> Matches:
    """Return each probe's top ``k`` distinct matches by descending score. Ties go to the smaller id."""
    matches = Matches(*map(np.concatenate, zip(Matches(), *partial_matches)))
    matches = matches.take(np.lexsort((matches.ids, -matches.scores, matches.probes)))
    matches = matches.take(find_run_offsets(matches.probes, matches.ids)[:-1])
    return matches.take(
        positions_in_runs(np.diff(find_run_offsets(matches.probes))) < k
    )


def rank(
    probe_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Matches:
    """Return the top ``k`` of ``vectors`` by inner product for each of the ``queries``."""
    effective_k, results = min(k, len(ids)), []
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(ids))
    for start in range(0, len(probe_ids), batch_size):
        batch = slice(start, start + batch_size)
        products = queries[batch] @ vectors.T
        cutoffs = (
            np.partition(products, -effective_k, axis=1)[:, -effective_k]
            - tolerance[batch]
        )
        rows, columns = np.divmod(
            np.flatnonzero(products >= cutoffs[:, None]), len(ids)
        )
        scores = paired_dot_products(queries[batch], vectors, rows, columns)
        results.append(
            top_k_matches(k, Matches(probe_ids[batch][rows], ids[columns], scores))
        )
    return Matches(*map(np.concatenate, zip(*results)))


def merge_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    """Merge shortlists into one per probe. The merge is streaming, so a probe can have any number of them."""

    def merge_partition(batches: Batches) -> Batches:
        pending = Matches()
        for batch in batches:
            (ids, offsets), (scores, _) = flatten_lists(batch["ids"]), flatten_lists(
                batch["scores"]
            )
            probe_ids = np.repeat(batch["probe"].to_numpy(), np.diff(offsets))
            top_matches = top_k_matches(k, pending, Matches(probe_ids, ids, scores))
            is_complete = top_matches.probes < probe_ids[-1]
            pending = top_matches.take(~is_complete)
            yield top_matches.take(is_complete).shortlists()
        yield pending.shortlists()

    return map_batches(
        shortlists.repartition("probe").sortWithinPartitions("probe"),
        merge_partition,
        SHORTLIST_SCHEMA,
    )
