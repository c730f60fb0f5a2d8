"""Store token ids in Parquet list columns, laid out for predicate pushdown and column pruning.

A store is a folder containing two tables. ``documents`` has one row per document, sorted by id within
and across files. ``shards`` has one row per file with its global token offset. It is written last, so
a store cannot be read after a failed write.

Document ids and offsets are sorted, so readers can use row group statistics and page indexes to skip
to a document or token position. Token counts are separate columns and can be read without the token ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import list_array
from tallyhouse.llm.common.documents import select_texts
from tallyhouse.llm.common.joins import attach
from tallyhouse.llm.common.tasks import Batches, map_batches, rebatch
from tallyhouse.llm.common.tokens import TOKENIZE_BATCH_BYTES, DocumentEncoder
from tallyhouse.sources.files import child

_DOCUMENTS_SCHEMA = "doc_id long, shard int, shard_start long, shard_end long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, first_token long, shard_tokens long"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet settings: the token id encoding, and the row group and page sizes used for data skipping.

    Dictionary encoding stores each id in only as many bits as the row group's distinct ids require.
    Delta encoding needs no dictionary page, which favours very small reads. The other columns are
    always delta-encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 512
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary widely, so the writer must check the page size every few rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(child(folder, "documents"))


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(child(folder, "shards"))


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    global_start = F.col("first_token") + F.col("shard_start")
    return attach(documents, shards, "shard").select(
        "doc_id", global_start.alias("start"), "n_tokens", "ids"
    )


def write_tokens(
    documents: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize documents (``doc_id``, ``text``) once and write their token ids to a new ``folder``.

    A null or empty text is encoded as just the end-of-document token. Every row is written: null ids
    sort first, and rows with duplicate ids are ordered deterministically. Other columns are ignored.
    """

    def encode_partition(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in rebatch(batches, "text", TOKENIZE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "shard_start": tokens_written + offsets[:-1],
                    "shard_end": tokens_written + offsets[1:],
                    "n_tokens": np.diff(offsets),
                    "ids": list_array(ids.view("<i4"), offsets),
                }
            )
            tokens_written += len(ids)

    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_df = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    writer = map_batches(sorted_df, encode_partition, _DOCUMENTS_SCHEMA).write.options(
        **layout.writer_options()
    )
    writer.parquet(child(folder, "documents"))

    stored_df = _read_documents(documents.sparkSession, folder)
    shard_sizes_df = stored_df.groupBy("shard").agg(
        F.max("shard_end").alias("shard_tokens")
    )
    # The unpartitioned window is safe: it sees one row per shuffle partition, regardless of corpus size.
    shard_offset = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes_df.withColumn("first_token", shard_offset).write.parquet(
        child(folder, "shards")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` and column projections are pushed down to the Parquet scan.
    """
    return _with_global_offsets(
        _read_documents(spark, folder), _read_shards(spark, folder)
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Like ``read_tokens``, but read only positions in ``[start, stop)``, trimming the boundary documents."""
    shard_stop = F.col("first_token") + F.col("shard_tokens")
    shards_df = _read_shards(spark, folder).where(
        (F.col("first_token") < stop) & (shard_stop > start)
    )
    shard_position = F.struct("shard", "first_token")
    first, last = shards_df.agg(F.min(shard_position), F.max(shard_position)).first()
    range_filter = F.lit(False)
    if first and start < stop:
        shard = F.col("shard")
        range_filter = (
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (F.col("shard_end") > start - first.first_token))
            & ((shard < last.shard) | (F.col("shard_start") < stop - last.first_token))
        )
    slice_start = F.greatest("start", F.lit(start))
    slice_length = (
        F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
    )
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), slice_length.cast("int")
    )
    documents_df = _with_global_offsets(
        _read_documents(spark, folder).where(range_filter), shards_df
    )
    return documents_df.select(
        "doc_id",
        slice_start.alias("start"),
        slice_length.alias("n_tokens"),
        ids.alias("ids"),
    )
