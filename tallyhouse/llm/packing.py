"""Pack documents into training sequences of several context sizes.

Follows Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the smallest
context size that fits it. Each tier is packed best-fit-decreasing, longest tier first, and its gaps are
filled from the shorter tiers. Sequences from the same tier with similar attention cost are then grouped
into a step, to avoid stragglers among the data-parallel ranks.

Documents are hash-partitioned into shards, which also mixes their sources, and each shard is encoded
and packed independently. The texts are shuffled once, and the token ids are never shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import lengths_to_offsets
from tallyhouse.llm.common.documents import select_texts
from tallyhouse.llm.common.tasks import map_groups, rebatch
from tallyhouse.llm.common.tokens import ID_TYPE, DocumentEncoder, pack_ids

# Number of low bits in sequence and step ids reserved for the per-shard counter.
_NUMBER_BITS = 36

_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "sequence_id",
    "offset",
    "context",
    "step_id",
    "rank",
)
_PIECE_SCHEMA = (
    ", ".join(f"{name} long" for name in ("doc_id", "doc_tokens", *_PLACEMENT_COLUMNS))
    + ", ids binary"
)

_length = attrgetter("length")
_room = attrgetter("room")


class Piece(NamedTuple):
    length: int
    document: int
    start: int


@dataclass
class ContextWindow:
    """A training sequence being packed, with a capacity of ``context`` tokens."""

    context: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    @property
    def room(self) -> int:
        return self.context - self.used

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length


def _split_pieces(pieces: Iterable[Piece], context_size: int) -> list[Piece]:
    """Split pieces into chunks of at most ``context_size`` tokens, sorted shortest first."""
    return sorted(
        Piece(min(context_size, length - offset), document, start + offset)
        for length, document, start in pieces
        for offset in range(0, length, context_size)
    )


def _best_fit_decreasing(
    pieces: Sequence[Piece], context_size: int
) -> list[ContextWindow]:
    """Place each piece, longest first, in the fullest window that fits it. Return the windows fullest first."""
    windows: list[ContextWindow] = []
    for piece in reversed(pieces):
        index = bisect_left(windows, piece.length, key=_room)
        window = (
            windows.pop(index) if index < len(windows) else ContextWindow(context_size)
        )
        window.add(piece)
        insort(windows, window, key=_room)
    return windows


def _fill_gaps(
    windows: Iterable[ContextWindow], unassigned: list[Piece]
) -> Iterator[ContextWindow]:
    """Fill each window with the longest ``unassigned`` pieces that fit, splitting a piece only if none does.

    When the unassigned pieces run out, the emptiest window is unpacked and its pieces are redistributed.
    """
    pending = deque(windows)
    while pending:
        window = pending.popleft()
        while window.room and (unassigned or pending):
            if not unassigned:
                unassigned += sorted(pending.pop().pieces)
            length, document, start = unassigned.pop(
                max(bisect_right(unassigned, window.room, key=_length) - 1, 0)
            )
            packed_length = min(length, window.room)
            window.add(Piece(packed_length, document, start))
            if packed_length < length:
                insort(
                    unassigned,
                    Piece(length - packed_length, document, start + packed_length),
                )
        yield window


def plan_windows(
    lengths: Sequence[int], context_sizes: Sequence[int]
) -> list[ContextWindow]:
    """Pack documents of the given lengths. Every window except the last is exactly full."""
    tiers = sorted(context_sizes, reverse=True)
    unassigned = [Piece(length, document, 0) for document, length in enumerate(lengths)]
    windows: list[ContextWindow] = []
    for context_size, next_context_size in zip(tiers, [*tiers[1:], 0]):
        pieces = _split_pieces(unassigned, context_size)
        split_index = bisect_right(pieces, next_context_size, key=_length)
        unassigned = pieces[:split_index]
        windows += _fill_gaps(
            _best_fit_decreasing(pieces[split_index:], context_size), unassigned
        )
    windows += _best_fit_decreasing(unassigned, tiers[-1])
    if windows:
        windows[-1].context = min(
            context_size for context_size in tiers if context_size >= windows[-1].used
        )
    return windows


def plan_steps(
    windows: Iterable[ContextWindow], num_ranks: int
) -> Iterator[list[ContextWindow]]:
    """Yield steps of ``num_ranks`` same-size windows with similar cost. A tier's last step may have fewer."""
    sorted_windows = sorted(
        windows, key=attrgetter("context", "attention_cost"), reverse=True
    )
    for _, group in groupby(sorted_windows, attrgetter("context")):
        tier = list(group)
        yield from (
            tier[start : start + num_ranks] for start in range(0, len(tier), num_ranks)
        )


def _iter_placements(
    steps: Iterable[list[ContextWindow]],
    step_ids: Iterator[int],
    sequence_ids: Iterator[int],
) -> Iterator[tuple[int, ...]]:
    for step, step_id in zip(steps, step_ids):
        for rank, (window, sequence_id) in enumerate(zip(step, sequence_ids)):
            offset = 0
            for length, document, start in window.pieces:
                yield document, start, length, sequence_id, offset, window.context, step_id, rank
                offset += length


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    context_sizes: Sequence[int] = (256, 1024, 4096),
    num_ranks: int = 8,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Encode and pack documents (``doc_id``, ``text``), and return one row per piece of a document.

    A piece holds the packed ``ids`` of ``length`` tokens from position ``start`` of a document with ``doc_tokens``
    tokens. It is placed at ``offset`` in sequence ``sequence_id``, which has a capacity of ``context`` tokens
    and is assigned to ``rank`` in step ``step_id``. Each shard of about ``shard_bytes`` of text leaves at
    most one sequence partially filled. The result doesn't depend on input order or partitioning.

    A null or empty text encodes to just the end-of-document token. Every row is packed, including rows
    with a null or duplicate id, and other columns are ignored.
    """

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_id = key[0].as_py() << _NUMBER_BITS
        step_ids = count(first_id)
        sequence_ids = count(first_id)
        # A shard skewed by duplicates of one row is packed in several batches.
        for batch in rebatch(batches, "text", 2 * shard_bytes):
            token_ids, offsets = encoder.encode(batch["text"])
            lengths = np.diff(offsets)
            steps = plan_steps(plan_windows(lengths.tolist(), context_sizes), num_ranks)
            doc_indices, *columns = np.array(
                list(_iter_placements(steps, step_ids, sequence_ids))
            ).T
            placements = dict(zip(_PLACEMENT_COLUMNS, columns))
            spans = zip(
                offsets[doc_indices] + placements["start"], placements["length"]
            )
            ordered_ids = np.concatenate(
                [token_ids[start : start + length] for start, length in spans]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "doc_tokens": lengths[doc_indices],
                    **placements,
                    "ids": pack_ids(
                        ordered_ids, lengths_to_offsets(placements["length"])
                    ),
                }
            )

    texts = select_texts(documents)
    num_shards = math.ceil(
        (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / shard_bytes
    )
    sharded = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    sharded = sharded.withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
    # Assign shards to partitions round-robin. Rehashing would give some partitions several shards and others none.
    num_partitions = min(
        num_shards, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = sharded.repartitionById(num_partitions, "shard").sortWithinPartitions(
        "shard", "draw", "doc_id"
    )
    return map_groups(partitioned, ["shard"], pack_shard, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with its packed ``ids`` padded to the context size and its ``piece_lengths``."""
    grouped = pieces.groupBy("sequence_id", "step_id", "rank", "context").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        )
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    context_bytes = (F.col("context") * ID_TYPE.itemsize).cast("int")
    padded_ids = F.rpad(
        token_ids, context_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return grouped.withColumns(
        {"ids": padded_ids, "piece_lengths": F.col("pieces.length")}
    ).drop("pieces")
