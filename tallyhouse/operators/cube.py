"""Cube aggregation with exact distinct counts that avoids replicating each row per grouping set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize


def _count_distinct_per_group(
    df: DataFrame, dimensions: Sequence[str], column: str
) -> DataFrame:
    """Return the grouping id, dimensions and distinct count of ``column`` for each cube group.

    Each value is reduced to the set of cube cells it occurs in. That set is bounded by the size of
    the cube, however many rows contain the value. Values with the same cell set are counted together,
    and only the distinct cell sets are rolled up.
    """
    cell_sets_df = (
        df.dropna(subset=column)
        .groupBy(column)
        .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("_cells"))
        .groupBy("_cells")
        .agg(F.count("*").alias("_values"))
    )

    def build_group_keys(dimension_mask: Sequence[bool]) -> Column:
        def roll_up(cell: Column) -> Column:
            return F.struct(
                *(
                    F.when(F.lit(keep), cell[name]).alias(name)
                    for name, keep in zip(dimensions, dimension_mask)
                )
            )

        return F.array_distinct(F.transform("_cells", roll_up))

    # In this order, each grouping set's array index equals its grouping id.
    grouping_sets = F.array(
        *map(build_group_keys, product([True, False], repeat=len(dimensions)))
    )
    return (
        cell_sets_df.select(
            "_values", F.posexplode(grouping_sets).alias("_level", "_groups")
        )
        .select("_values", "_level", F.inline("_groups"))
        .groupBy("_level", *dimensions)
        .agg(F.sum("_values"))
    )


def exact_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, str],
    distinct_counts: Mapping[str, str],
    level: str,
) -> DataFrame:
    """Compute named sums and exact distinct counts for every subset of a few low-cardinality dimensions.

    ``level`` names the grouping id column, which has a bit set for each rolled-up dimension.
    Counting distinct values inside Spark's ``cube`` would shuffle each row once per grouping set and
    measure, 24 times for three dimensions and two counts. This shuffles it once per distinct count.
    """
    df = materialize(df)
    group_keys = [level, *dimensions]
    cube_df = df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias(level),
        *(F.sum(column).alias(name) for name, column in sums.items()),
    )
    for name, column in distinct_counts.items():
        counts_df = _count_distinct_per_group(df, dimensions, column).toDF(
            *group_keys, name
        )
        cube_df = join_null_safe(cube_df, counts_df, group_keys).fillna({name: 0})
    return cube_df.select(*group_keys, *sums, *distinct_counts)
