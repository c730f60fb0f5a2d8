"""BagMinHash signatures and exact weighted Jaccard similarity for multisets (bags) of shingles.

Weighted Jaccard similarity is the sum of the per-shingle minimum counts divided by the sum of the maximums.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import (
    find_run_offsets,
    splitmix64,
    splitmix64_at,
    offsets_to_parent_indices,
    positions_in_runs,
)
from tallyhouse.llm.common.words import split_words

COMPONENT_TYPE = np.dtype("<u2")

_POINTS_PER_BATCH = 1 << 15
_COLUMNS_PER_BATCH = 4096


class Bags(NamedTuple):
    """``size`` non-empty multisets, where bag ``owners[i]`` contains ``counts[i]`` copies of ``elements[i]``."""

    size: int
    owners: np.ndarray
    elements: np.ndarray
    counts: np.ndarray

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a bag index and a hash per element occurrence, reducing multiset overlap to set overlap."""
        occurrence_hashes = splitmix64_at(
            np.repeat(self.elements, self.counts), positions_in_runs(self.counts)
        )
        return np.repeat(self.owners, self.counts), occurrence_hashes


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    shingles, offsets = split_words(texts).shingles(shingle_words)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    bag_indices = offsets_to_parent_indices(offsets)
    run_offsets = find_run_offsets(bag_indices, shingles)
    return Bags(
        len(texts),
        bag_indices[run_offsets[:-1]],
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
    )


class _PoissonProcesses(NamedTuple):
    """Poisson processes that each span ``rate`` weight levels, of which only the lowest ``reached`` are accepted."""

    owner: np.ndarray
    seed: np.ndarray
    rate: np.ndarray
    reached: np.ndarray
    time: np.ndarray


def _init_processes(bags: Bags) -> _PoissonProcesses:
    """Create one process per element for each level range (0, 1], (1, 2], (2, 4], ... that its count reaches."""
    num_ranges = np.frexp(bags.counts - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(num_ranges)), num_ranges)
    depth = positions_in_runs(num_ranges)
    lower_bounds = (1 << depth) >> 1
    seeds = splitmix64_at(bags.elements[element_idx], depth)
    reached = bags.counts[element_idx] - lower_bounds
    return _PoissonProcesses(
        bags.owners[element_idx],
        seeds,
        np.maximum(lower_bounds, 1),
        reached,
        np.zeros(len(element_idx)),
    )


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Return one signature per bag. Two signatures match in a component with probability equal to their similarity.

    Follows Ertl, "BagMinHash" (2018). Each unit of an element's count is a weight level with its own
    Poisson process, whose points are assigned to random components; each component keeps its earliest
    point. Rather than iterating over levels, a whole range of levels shares one process, and random
    bits assign each of its points to a single level. A process stops once it has passed the bag's
    latest retained point, so most elements of a long text need only one draw.

    Each component stores 16 bits of its point, which adds 1 in 65,536 to the match probability.
    """
    min_times = np.full((bags.size, num_components), np.inf)
    signatures = np.zeros(min_times.shape, COMPONENT_TYPE)
    active, num_drawn = _init_processes(bags), 0
    while len(active.owner):
        # Short texts have few processes that each need many points, so draw several per iteration.
        stride = max(1, min(num_drawn, _POINTS_PER_BATCH // len(active.owner)))
        point_hashes = splitmix64_at(
            active.seed[:, None], np.arange(num_drawn, num_drawn + stride)
        )
        intervals = (
            -np.log(((point_hashes >> np.uint64(11)) + 1) * 2.0**-53)
            / active.rate[:, None]
        )
        intervals[:, 0] += active.time
        times = np.cumsum(intervals, axis=1)
        random_bits = (splitmix64(point_hashes) >> np.uint64(1)).view(np.int64)
        is_accepted = (random_bits & (active.rate[:, None] - 1)) < active.reached[
            :, None
        ]
        flat_indices = (
            active.owner[:, None] * num_components
            + ((random_bits >> 32) * num_components >> 31)
        )[is_accepted]
        arrival_times = times[is_accepted]
        np.minimum.at(min_times.ravel(), flat_indices, arrival_times)
        is_earliest = min_times.ravel()[flat_indices] == arrival_times
        signatures.ravel()[flat_indices[is_earliest]] = point_hashes[is_accepted][
            is_earliest
        ].astype(COMPONENT_TYPE)
        still_active = np.flatnonzero(
            times[:, -1] < min_times.max(axis=1)[active.owner]
        )
        active = _PoissonProcesses(
            *(array[still_active] for array in active._replace(time=times[:, -1]))
        )
        num_drawn += stride
    return signatures


def find_similar_pairs(
    bags: Bags,
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (``left``, ``right``) bag pairs with different labels and a similarity of at least ``threshold``."""
    bag_indices, items = bags.items()
    sizes = np.bincount(bag_indices, minlength=bags.size)
    order = np.argsort(items)
    bag_indices = bag_indices[order]
    run_offsets = find_run_offsets(items[order])
    item_labels = labels[bag_indices]
    spans_labels = np.minimum.reduceat(
        item_labels, run_offsets[:-1]
    ) < np.maximum.reduceat(item_labels, run_offsets[:-1])
    is_shared = np.repeat(spans_labels, np.diff(run_offsets))
    bag_indices = bag_indices[is_shared]
    columns = np.repeat(np.cumsum(spans_labels) - 1, np.diff(run_offsets))[is_shared]
    # A bag's overlap with all other labels combined bounds its overlap with any one of their bags, so prune on that.
    is_viable = np.bincount(bag_indices, minlength=bags.size) / sizes >= threshold
    left = left[is_viable[left]]
    right = right[is_viable[right]]
    overlap = np.zeros((len(left), len(right)))
    for start in range(
        0, spans_labels.sum() if overlap.size else 0, _COLUMNS_PER_BATCH
    ):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((bags.size, columns[batch][-1] - start + 1), np.float32)
        incidence[bag_indices[batch], columns[batch] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    is_similar = overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    rows, columns = np.nonzero(is_similar & (labels[left, None] != labels[right]))
    return left[rows], right[columns]
