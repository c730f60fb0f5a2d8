"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

Exact duplicates are handled first. The remaining texts share an LSH *bucket* when their signatures match
on an entire band. Every pair in a bucket is either verified directly or connected through verified
edges, without ever enumerating the pairs:

1. Each text is compared with one *pivot*, the most central text in most of its buckets. This connects
   a large cluster of near duplicates with one comparison per text.
2. In buckets that still span several connected components, texts are compared with those of the other
   components, in tiles of bounded size. Where that would take many tiles, as with texts that share
   boilerplate, a shingle count first prunes the texts whose content is mostly unique.

In both steps, the ``meeting`` column identifies a candidate group and ``party`` a subgroup within it.
Only texts from different subgroups are matched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import binary_array, find_run_offsets, list_array
from tallyhouse.llm.common.documents import select_texts
from tallyhouse.llm.common.joins import attach, fingerprint
from tallyhouse.llm.common.tasks import (
    Batches,
    map_batches,
    map_column,
    map_groups,
    rebatch,
)
from tallyhouse.llm.common.tiles import (
    TILE_KEYS,
    replicate_to_tiles,
    union_components,
    split_tile,
)
from tallyhouse.llm.minhash.bags import (
    COMPONENT_TYPE,
    build_shingle_bags,
    compute_signatures,
    find_similar_pairs,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.scratch import materialize, materialize_with_metric

# Signature computation is fastest when its working arrays fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 256 << 10

# Added to each text's size so that the byte limit also caps the number of texts per block.
_TEXT_OVERHEAD_BYTES = 3000

# Above this many blocks, replicating a text to each one costs more than counting its shingles.
_SKEW_THRESHOLD_BLOCKS = 4


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts with similarity ``s`` share no bucket with probability ``(1 - s ** band_rows) ** bands``. With
    the defaults, this false negative rate is 6 in 100,000 at 0.8 and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_bytes: int = 4 << 20


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    num_components = config.bands * config.band_rows

    def compute_batch_signatures(values: pa.Array) -> pa.Array:
        signatures = compute_signatures(
            build_shingle_bags(values, config.shingle_words), num_components
        )
        return binary_array(
            signatures.ravel(), np.arange(len(values) + 1) * num_components
        )

    signature = map_column(
        "text", compute_batch_signatures, "binary", _SIGNATURE_BATCH_BYTES
    )
    return texts.select(
        "doc_id", fingerprint("text").alias("content"), signature.alias("signature")
    )


def _with_group_min(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add column ``name`` with the minimum ``value`` per ``key``, or null if the key has only one distinct value."""
    bounds = df.groupBy(key).agg(
        F.min(value).alias(name), F.max(value).alias("largest")
    )
    return attach(
        df, bounds.where(F.col(name) < F.col("largest")).select(key, name), key
    )


def _assign_lsh_buckets(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return a row per ``doc_id`` and ``bucket`` with the bucket's size as ``count``, omitting singleton buckets."""
    band_bytes = config.band_rows * COMPONENT_TYPE.itemsize
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(config.bands)
    ]
    entries = sketches.select(
        "doc_id", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").count().where(F.col("count") > 1)
    return attach(entries, bucket_sizes, "bucket").dropna(subset="count")


def _build_pivot_candidate_groups(bucket_members: DataFrame) -> DataFrame:
    """Build one candidate group per pivot, with the pivot in one subgroup and its assigned texts in the other.

    A text's centrality is the total size of its buckets, which tends to favour an original over its edited copies.
    """
    centrality = bucket_members.groupBy("doc_id").agg(F.sum("count").alias("company"))
    most_central = F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot")
    pivots = (
        bucket_members.join(centrality, "doc_id").groupBy("bucket").agg(most_central)
    )
    non_pivots = (
        attach(bucket_members, pivots, "bucket")
        .where(F.col("doc_id") != F.col("pivot"))
        .groupBy("doc_id")
    )
    assignments = non_pivots.agg(F.mode("pivot", deterministic=True).alias("meeting"))
    group_members = F.posexplode(F.array("meeting", "doc_id")).alias("party", "doc_id")
    return assignments.select("meeting", group_members).distinct()


def _build_remaining_candidate_groups(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build candidate groups from the buckets that span several components, with one subgroup per component.

    Buckets with the same minimum component id are merged, so texts are compared once instead of once per band.
    """
    labelled = attach(bucket_members, components.toDF("doc_id", "component"), "doc_id")
    labelled = labelled.select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("party")
    )
    multi_component = _with_group_min(labelled, "bucket", "party", "meeting").dropna(
        subset="meeting"
    )
    return multi_component.select("meeting", "party", "doc_id").distinct()


def _find_oversized_groups(attendees: DataFrame, block_bytes: int) -> DataFrame:
    """Return the candidate groups that exceed one block, with their largest subgroup (``host``) and block counts."""
    subgroup_sizes = attendees.groupBy("meeting", "party").agg(
        F.sum("size").alias("size")
    )
    return (
        subgroup_sizes.groupBy("meeting")
        .agg(
            F.sum("size").alias("total"), F.max(F.struct("size", "party")).alias("host")
        )
        .where(F.col("total") > block_bytes)
        .select(
            "meeting",
            F.col("host.party").alias("host"),
            F.ceil(F.col("host.size") / block_bytes).alias("host_blocks"),
            F.ceil((F.col("total") - F.col("host.size")) / block_bytes).alias(
                "guest_blocks"
            ),
        )
    )


def _find_viable_candidates(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the ids of texts whose overlap with all other subgroups combined is large enough to allow a match."""

    def extract_shingles(batches: Batches) -> Batches:
        for batch in rebatch(batches, "text", _SIGNATURE_BATCH_BYTES):
            bag_indices, items = build_shingle_bags(
                batch["text"], config.shingle_words
            ).items()
            item_lists = list_array(items.view(np.int64), find_run_offsets(bag_indices))
            yield batch.drop_columns("text").append_column("items", item_lists)

    schema = "doc_id long, party long, items array<long>"
    shingled = map_batches(
        texts.select("doc_id", "party", "text"), extract_shingles, schema
    )
    items = materialize(shingled.withColumn("weight", F.size("items"))).withColumn(
        "item", F.explode("items")
    )
    shared_items = _with_group_min(
        items.drop("items"), "item", "party", "first"
    ).dropna(subset="first")
    shared_counts = shared_items.groupBy("doc_id", "weight").count()
    return shared_counts.where(
        F.col("count") / F.col("weight") >= config.threshold
    ).select("doc_id")


def _prune_skewed_groups(
    groups: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Drop the members of skewed candidate groups that provably have no match in their group."""
    groups = materialize(groups)
    oversized = _find_oversized_groups(texts.join(groups, "doc_id"), config.block_bytes)
    skewed, num_skewed = materialize_with_metric(
        oversized.where(F.col("guest_blocks") > _SKEW_THRESHOLD_BLOCKS), F.count("*")
    )
    if not num_skewed:
        return groups
    flagged = attach(groups, skewed.select("meeting", "host"), "meeting")
    skewed_rows, other_rows = (
        flagged.where(predicate("host")).drop("host")
        for predicate in (F.isnotnull, F.isnull)
    )
    viable_ids = _find_viable_candidates(
        texts.join(skewed_rows.select("doc_id", "party").distinct(), "doc_id"), config
    )
    return materialize(
        other_rows.unionByName(skewed_rows.join(viable_ids, "doc_id", "semi"))
    )


def _meeting_tiles(attendees: DataFrame, block_bytes: int) -> DataFrame:
    """Split candidate groups into tiles, skipping tiles that would only compare the largest subgroup with itself."""
    # A small group has no ``host`` subgroup, and all of its rows go into a single block.
    other_blocks = F.coalesce("guest_blocks", F.lit(1))
    largest_blocks = F.zeroifnull("host_blocks")
    in_largest = F.col("party") == F.col("host")
    row_hash = F.xxhash64("doc_id", "text")
    tiles = replicate_to_tiles(
        attach(attendees, _find_oversized_groups(attendees, block_bytes), "meeting"),
        block=F.when(
            in_largest, other_blocks + F.pmod(row_hash, largest_blocks)
        ).otherwise(F.pmod(row_hash, other_blocks)),
        partners=F.when(in_largest, other_blocks).otherwise(
            other_blocks + largest_blocks
        ),
    )
    return tiles.select("meeting", *TILE_KEYS, "block", "party", "doc_id", "text")


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges that connect all similar texts from different subgroups of the same candidate group."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        left, right = find_similar_pairs(
            bags, tile["party"].to_numpy(), *split_tile(tile), config.threshold
        )
        ids, nodes = np.unique(tile["doc_id"].to_numpy(), return_inverse=True)
        roots = np.arange(len(ids))
        union_components(roots, nodes[left], nodes[right])
        is_non_root = ids != ids[roots]
        return pa.table({"doc_id": ids[is_non_root], "root": ids[roots[is_non_root]]})

    tiles = _meeting_tiles(texts.join(groups, "doc_id"), config.block_bytes)
    return map_groups(
        tiles, ["meeting", *TILE_KEYS], verify_tile, "doc_id long, root long"
    )


def find_near_duplicate_groups(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near duplicates.

    Returns one row per id, with the smallest id in its group as ``group_id`` and ``kept`` set if that is its own.
    Texts are lowercased and split on whitespace. A text shorter than one shingle only matches texts
    with the same words, so null, empty and blank texts form a single group.

    Rows with a null id are dropped. Rows that share an id are treated as one document, which can match
    through any of its texts. Other columns are ignored.
    """
    texts = select_texts(documents).dropna(subset="doc_id")
    sketches = materialize(_compute_sketches(texts, config))
    with_original = _with_group_min(sketches, "content", "doc_id", "original")
    is_exact_duplicate = F.coalesce(F.col("doc_id") > F.col("original"), F.lit(False))
    bucket_members = materialize(
        _assign_lsh_buckets(with_original.where(~is_exact_duplicate), config).distinct()
    )

    candidate_ids = bucket_members.select(
        "doc_id", F.lit(True).alias("wanted")
    ).distinct()
    candidates = (
        attach(texts, candidate_ids, "doc_id")
        .where("wanted")
        .select("doc_id", "text")
        .distinct()
    )
    candidates = materialize(
        candidates.withColumn("size", F.octet_length("text") + _TEXT_OVERHEAD_BYTES)
    )

    edges = _verify_candidates(
        materialize(_build_pivot_candidate_groups(bucket_members)), candidates, config
    )
    components = connected_components(
        edges.union(
            with_original.where(is_exact_duplicate).select("doc_id", "original")
        )
    )
    remaining_groups = _prune_skewed_groups(
        _build_remaining_candidate_groups(bucket_members, components),
        candidates,
        config,
    )
    edges = _verify_candidates(remaining_groups, candidates, config)
    components = connected_components(edges.union(components)).toDF(
        "doc_id", "component"
    )

    grouped = sketches.select("doc_id").distinct().join(components, "doc_id", "left")
    return grouped.select(
        "doc_id",
        F.coalesce("component", "doc_id").alias("group_id"),
        F.isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The retained row has the group's smallest id. Rows with a null id belong to no group and are all kept.
    """
    dropped_ids = (
        find_near_duplicate_groups(documents, config)
        .where(~F.col("kept"))
        .select("doc_id", "kept")
    )
    id_counts = (
        select_texts(documents).dropna(subset="doc_id").groupBy("doc_id").count()
    )
    repeated_ids = id_counts.where(F.col("count") > 1).select(
        "doc_id", F.lit(True).alias("kept")
    )
    keep_flags = (
        dropped_ids.union(repeated_ids)
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"))
    )

    flagged = attach(
        documents.select("doc_id", F.struct("*").alias("row")), keep_flags, "doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    first_rows = (
        flagged.where("kept").withColumn("turn", row_number).where(F.col("turn") == 1)
    )
    return (
        flagged.where(F.isnull("kept"))
        .select("row.*")
        .union(first_rows.select("row.*"))
    )
