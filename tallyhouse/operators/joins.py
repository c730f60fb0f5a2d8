"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.labels import all_of
from tallyhouse.operators.skew import join_salted
from tallyhouse.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table with one row per key, treating null keys as equal, as ``groupBy`` does.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a
    shuffle, which an aggregate on the join key does not. The null-safe comparison forces another
    shuffle, so also use this function to join rows to their own group aggregates.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_membership(
    df: DataFrame, value: ColumnOrName, members_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if ``value`` is in the single-column ``members_df``. Nulls never match."""
    lookup_df = (
        members_df.toDF("_member").dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    joined_df = join_null_safe(
        df.withColumn("_member", as_column(value)), lookup_df, ["_member"]
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull()).drop("_member")


def join_as_of(
    events_df: DataFrame, states_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each event to the latest state for its key on or before the event date.

    ``states_df`` must have at most one row per key and date. States become non-overlapping validity
    periods, so each event matches at most one. Each event is still compared with every period for its
    key, so if a key has both many events and many states, reduce its events to one per day first.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    periods_df = states_df.dropna(subset=[key, date_col]).withColumn(
        "_until", next_date
    )
    periods_df = materialize(periods_df.withColumnRenamed(date_col, "_from"))
    is_expired = F.coalesce(F.col(date_col) >= F.col("_until"), F.lit(False))
    is_in_period = (F.col(date_col) >= F.col("_from")) & ~is_expired
    return join_salted(events_df, periods_df, [key], "left", is_in_period).drop(
        "_from", "_until"
    )
