"""Queries that run each corpus operator over its full input table in a corpus folder."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import codec
from tallyhouse.llm.common.arrays import flatten_lists
from tallyhouse.llm.common.tasks import Batches, map_batches
from tallyhouse.llm.common.tokens import ID_TYPE, resolve_tokenizer_path
from tallyhouse.llm.corpus import (
    BYTE_VOCABULARY,
    QUALITY_TARGET,
    TOXICITY_TARGET,
    read_corpus,
    create_training_encoder,
)
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.extraction.main_text import main_text
from tallyhouse.llm.minhash.dedup import find_near_duplicate_groups
from tallyhouse.llm.neighbours.search import find_nearest_neighbours
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality.discriminant import train_quality
from tallyhouse.llm.token_store import read_tokens, write_tokens
from tallyhouse.llm.toxicity.classifier import train_toxicity
from tallyhouse.llm.warc.reader import list_captures
from tallyhouse.llm.warc.writer import write_archives
from tallyhouse.sources.files import child
from tallyhouse.sources.scratch import create_scratch_folder


def archived_pages(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to ``location`` (default: a scratch folder) and list the captures read back."""
    location = location or child(create_scratch_folder(spark, "pages"), "archives")
    write_archives(read_corpus(spark, folder, "pages"), location)
    return list_captures(spark, location)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    _, scores_df = train_toxicity(
        read_corpus(spark, folder, "documents"),
        TOXICITY_TARGET.training_labels(spark, folder),
    )
    return TOXICITY_TARGET.report(scores_df)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component among vectors with the same label."""
    return find_near_duplicate_vectors(read_corpus(spark, folder, "embeddings"))


def bpe_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    return codec.encode_and_decode(
        read_corpus(spark, folder, "documents"), tokenizer_path
    ).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents_df = read_corpus(spark, folder, "documents")
    model = train_quality(documents_df, QUALITY_TARGET.training_labels(spark, folder))
    return QUALITY_TARGET.report(
        documents_df.select("doc_id", model.score("text").alias("score"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's extracted main text and its length in characters."""
    texts_df = read_corpus(spark, folder, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(
    spark: SparkSession, folder: str, query_every: int = 20
) -> DataFrame:
    """Search all vectors for the nearest neighbours of each vector whose id is divisible by ``query_every``."""
    embeddings_df = read_corpus(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.where(F.col("vec_id") % query_every == 0), embeddings_df
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its ids."""
    pieces_df = pack_documents(
        read_corpus(spark, folder, "documents"), create_training_encoder(tokenizer_dir)
    )
    placement_columns = (
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
        "rank",
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_columns,
    )


def _with_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids, offsets = flatten_lists(batch["ids"])
        checksums = [
            zlib.crc32(ids[start:stop].astype(ID_TYPE))
            for start, stop in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to ``location`` (default: a scratch folder) and checksum the ids read back."""
    location = location or create_scratch_folder(spark, "tokens")
    write_tokens(
        read_corpus(spark, folder, "documents"),
        location,
        create_training_encoder(tokenizer_dir),
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(read_tokens(spark, location), _with_checksums, schema)


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_corpus(spark, folder, "documents"))
