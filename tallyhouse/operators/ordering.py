"""Row numbers, running totals and lead values that avoid sorting a table or hot group in one task.

A window function sorts each window partition in a single task. These operators give the same results
by sorting range partitions in parallel and offsetting each by the totals of the preceding partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize

# Groups with more rows than this are split across multiple tasks.
HOT_GROUP_ROW_THRESHOLD = 50_000

_SAMPLED_ROWS_PER_HOT_GROUP = 200
_MAX_SEQUENCE_LENGTH = 100_000

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33

SortOrder = Sequence[ColumnOrName]


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition id ``_range`` and 1-based position ``_place``.

    The result is materialized because range bounds are sampled and could change on recomputation.
    """
    # Break ties by source partition id. This spreads many equal rows across range partitions
    # and, unlike a random salt, is deterministic when a task is retried.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    materialized_df = materialize(
        sorted_df.select(*df.columns, F.monotonically_increasing_id().alias("_id"))
    )
    return materialized_df.select(
        *df.columns,
        F.shiftright("_id", _ROW_BITS).cast("int").alias("_range"),
        (F.col("_id") % 2**_ROW_BITS + 1).alias("_place"),
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, *measures: Column
) -> list[tuple[Column, int]]:
    """For each additive measure, return its total over a row's preceding partitions and its grand total."""
    # Safe to collect: one row per partition, so the shuffle partition count bounds the result size.
    totals = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy("_range").agg(*measures).collect()
    }
    zeros = [0] * len(measures)
    partition_totals = [
        totals.get(index, zeros) for index in range(max(totals, default=0) + 1)
    ]
    offsets = []
    for values in zip(*partition_totals):
        prefix_sums = list(accumulate((value or 0 for value in values), initial=0))
        offset = F.from_json(F.lit(json.dumps(prefix_sums)), "array<bigint>")[
            F.col("_range")
        ]
        offsets.append((offset, prefix_sums[-1]))
    return offsets


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add ``output_col``, a gapless 1-based global row number that is stable across reads."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    [(row_offset, _)] = _compute_range_offsets(partitioned_df, F.count("*"))
    return partitioned_df.select(
        *df.columns, (row_offset + F.col("_place")).alias(output_col)
    )


def running_share(df: DataFrame, order_by: SortOrder, value_col: str) -> DataFrame:
    """Add each row's ``rank``, and the ``running_total`` and ``running_share`` of an integer column."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    (row_offset, _), (value_offset, total) = _compute_range_offsets(
        partitioned_df, F.count("*"), F.sum(value_col)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.select(
        *df.columns,
        (row_offset + F.col("_place")).alias("rank"),
        (value_offset + F.zeroifnull(F.sum(value_col).over(running_window))).alias(
            "running_total"
        ),
    ).withColumn("running_share", F.try_divide("running_total", F.lit(total)))


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_GROUP_ROW_THRESHOLD
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular groups and hot groups above roughly ``hot_rows`` rows (None if absent).

    Group sizes are estimated from a sample. This affects only how a group is processed, not its result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / hot_rows)
    sample_counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_n"))
    )
    hot_keys_df = sample_counts_df.where(F.col("_n") > hot_rows * fraction).select(
        *keys
    )
    if hot_keys_df.isEmpty():
        return df, None
    hot_keys_df = materialize(hot_keys_df)
    return join_null_safe(df, hot_keys_df, keys, "anti"), join_null_safe(
        df, hot_keys_df, keys, "semi"
    )


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    hot_rows: int = HOT_GROUP_ROW_THRESHOLD,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group. Null keys form one group."""
    regular_df, hot_df = split_hot_groups(df, keys, hot_rows)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    numbered_df = regular_df.withColumn(
        output_col, F.row_number().over(window).cast("bigint")
    )
    if hot_df is None:
        return numbered_df
    hot_df = add_global_row_number(hot_df, [*keys, *order_by], "_number")
    group_starts_df = hot_df.groupBy(*keys).agg(F.min("_number").alias("_start"))
    group_row_number = (F.col("_number") - F.col("_start") + 1).alias(output_col)
    return numbered_df.unionByName(
        join_null_safe(hot_df, group_starts_df, keys).select(
            *df.columns, group_row_number
        )
    )


def add_group_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
    hot_rows: int = HOT_GROUP_ROW_THRESHOLD,
) -> DataFrame:
    """Add ``output_col`` with ``value_col`` from the group's next row, or null for its last row."""
    regular_df, hot_df = split_hot_groups(df, keys, hot_rows)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    with_lead_df = regular_df.withColumn(output_col, F.lead(value_col).over(window))
    if hot_df is None:
        return with_lead_df
    hot_df = add_global_row_number(hot_df, [*keys, *order_by], "_number")
    next_rows_df = hot_df.select(
        *keys,
        (F.col("_number") - 1).alias("_number"),
        hot_df[value_col].alias(output_col),
    )
    return with_lead_df.unionByName(
        join_null_safe(hot_df, next_rows_df, [*keys, "_number"]).drop("_number")
    )


def explode_sequence(
    df: DataFrame, stop_col: str, output_col: str, spread: bool = False
) -> DataFrame:
    """Repeat each row for ``output_col`` = 1 through ``stop_col``, which must be positive.

    The sequence is generated in chunks to avoid building a large array. With ``spread``, the chunks
    are also repartitioned across tasks.
    """
    chunks_df = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), stop_col, F.lit(_MAX_SEQUENCE_LENGTH)))
    )
    if spread:
        chunks_df = chunks_df.repartition(*chunks_df.columns)
    chunk_values = F.sequence(
        "_first", F.least(F.col("_first") + (_MAX_SEQUENCE_LENGTH - 1), stop_col)
    )
    return chunks_df.select(*df.columns, F.explode(chunk_values).alias(output_col))
