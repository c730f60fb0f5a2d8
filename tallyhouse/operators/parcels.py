"""Packed shuffles that serialize many narrow rows into compressed columnar payloads.

In row format, an order line takes several times as many bytes in a shuffle as in its table. Here the
rows that a task sends to one hash bucket are serialized together as Parquet. Buckets are processed with
Arrow, which compares raw bytes: keys must be integers, dates or strings without a collation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows that a task serializes or deserializes at a time.
ROWS_AT_ONCE = 500_000

_BLOCK, _PARCEL = "_salted_block", "_parcel"

_PARQUET_ENCODINGS = {
    pa.string(): "DELTA_BYTE_ARRAY",
    pa.date32(): "BYTE_STREAM_SPLIT",
    pa.int32(): "BYTE_STREAM_SPLIT",
    pa.int64(): "BYTE_STREAM_SPLIT",
}


def _parcel(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        column_encoding={
            field.name: _PARQUET_ENCODINGS.get(field.type, "PLAIN")
            for field in table.schema
        },
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_batches(
    packed: pa.Table | pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for payload in packed[_PARCEL]:
        yield from pq.ParquetFile(payload.as_buffer()).read(use_threads=False).cast(
            schema
        ).to_batches()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _pack_partitions(
    df: DataFrame, key: str, num_buckets: int
) -> tuple[DataFrame, pa.Schema]:
    """Bucket ``df`` by ``key`` and ``_salt``; return the Parquet payloads and the schema of their rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            table = table.sort_by(_BLOCK)
            bucket_ids, offsets, sizes = np.unique(
                table[_BLOCK].to_numpy(), return_index=True, return_counts=True
            )
            table = table.drop_columns(_BLOCK)
            payloads = [
                _parcel(table.slice(offset, size))
                for offset, size in zip(offsets, sizes)
            ]
            yield pa.record_batch({_BLOCK: bucket_ids, _PARCEL: payloads})

    # A key's salts map to consecutive buckets, so its first ``num_buckets`` salts never collide.
    bucket_id = F.pmod(F.hash(key).cast("bigint") + F.col("_salt"), F.lit(num_buckets))
    bucketed_df = df.withColumn(_BLOCK, bucket_id.cast("int")).drop("_salt")
    payload_schema = to_arrow_schema(bucketed_df.drop(_BLOCK).schema.toNullable())
    return (
        bucketed_df.mapInArrow(pack, f"{_BLOCK} INT, {_PARCEL} BINARY"),
        payload_schema,
    )


def join_packed(
    df: DataFrame, lookup_df: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``key`` and ``_salt`` using a packed shuffle, and drop ``_salt``.

    ``key`` must have the same type on both sides, and ``lookup_df`` must replicate a key's rows for each
    of its salts, numbered from 0. A task holds one bucket from each side in memory at a time.
    """
    value_columns = lookup_df.drop(key, "_salt").columns
    left_df, left_schema = _pack_partitions(df, key, num_buckets)
    right_df, right_schema = _pack_partitions(
        lookup_df.where(F.isnotnull(key) & (F.col("_salt") < num_buckets)),
        key,
        num_buckets,
    )
    array_columns = {
        name: F.array(F.lit(None).cast(lookup_df.schema[name].dataType))
        for name in value_columns
    }
    schema = df.drop("_salt").withColumns(array_columns).schema.toNullable()

    def join_bucket(left_packed: pa.Table, right_packed: pa.Table) -> pa.Table:
        left = pa.Table.from_batches(
            _deserialize_batches(left_packed, left_schema), left_schema
        )
        right = pa.Table.from_batches(
            _deserialize_batches(right_packed, right_schema), right_schema
        )
        right = right.group_by(key, use_threads=False).aggregate(
            [(name, "list") for name in value_columns]
        )
        match_indices = pc.index_in(left[key], right[key].combine_chunks())
        for name in value_columns:
            left = left.append_column(name, right[f"{name}_list"].take(match_indices))
        return left

    joined_df = (
        left_df.groupBy(_BLOCK)
        .cogroup(right_df.groupBy(_BLOCK))
        .applyInArrow(join_bucket, schema)
    )
    # Explode rows with multiple matches outside Arrow, where Spark can stream the output.
    return joined_df.select(
        *left_schema.names, F.inline_outer(F.arrays_zip(*value_columns))
    )


def flag_first_occurrences(
    df: DataFrame, key: str, columns: Sequence[str], num_buckets: int
) -> DataFrame:
    """Replace each of ``columns`` with a flag marking the first occurrence of a non-null value per ``key``.

    Rows with the same key and value must have the same ``_salt``, which is dropped. Each bucket is
    processed by one task, whose only state is its distinct key-value pairs.
    """
    packed_df, payload_schema = _pack_partitions(df, key, num_buckets)
    schema = (
        df.drop("_salt")
        .withColumns(dict.fromkeys(columns, F.lit(True)))
        .schema.toNullable()
    )

    def flag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {
            name: payload_schema.empty_table().select([key, name]) for name in columns
        }
        for table in _coalesce_batches(
            chunk
            for batch in batches
            for chunk in _deserialize_batches(batch, payload_schema)
        ):
            for name in columns:
                pairs = pa.concat_tables([seen[name], table.select([key, name])])
                indexed_pairs = pairs.append_column(
                    "_row", pa.array(np.arange(len(pairs)))
                )
                first_rows = indexed_pairs.group_by(
                    [key, name], use_threads=False
                ).aggregate([("_row", "min")])
                first_rows = first_rows.filter(first_rows[name].is_valid())
                seen[name] = first_rows.select([key, name])
                flags = np.zeros(len(pairs), bool)
                flags[first_rows["_row_min"].to_numpy()] = True
                table = table.set_column(
                    payload_schema.get_field_index(name),
                    name,
                    pa.array(flags[-len(table) :]),
                )
            yield from table.to_batches()

    return packed_df.repartitionById(num_buckets, _BLOCK).mapInArrow(
        flag_partition, schema
    )
