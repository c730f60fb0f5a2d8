"""Helpers for joining large or skewed tables to narrow lookup tables, and for bounded sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.skew import look_up
from tallyhouse.sources.scratch import materialize_with_metric

# A million rows with a few numeric columns produce a hash table of tens of megabytes.
BROADCAST_ROWS = 1_000_000

_HASH_RANGE = 1 << 40


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the given columns as a hex string."""
    return F.concat_ws(
        "-", *(F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2))
    )


def attach(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to the narrow table ``lookup_df`` on ``key``.

    The lookup table is materialized and counted. If it is small, it is broadcast to avoid shuffling
    ``df``. Otherwise ``df`` is shuffled and its hot keys are salted.
    """
    materialized_df, row_count = materialize_with_metric(lookup_df, F.count("*"))
    if row_count <= BROADCAST_ROWS:
        return df.join(F.broadcast(materialized_df), key, "left")
    return look_up(df, {key: materialized_df})


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows, chosen by hashing the unique ``key``."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    # Pre-filter to keep the final sort small, regardless of the number of input partitions.
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.where(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )
