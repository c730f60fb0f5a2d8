"""Skew-resistant joins and distinct counts for data in which one key holds a large share of the rows.

If the right side is small enough for Spark to broadcast, there is no shuffle and no skew to handle.
Otherwise, hot keys are detected by sampling and salted: their rows are distributed over several
join keys, and the few matching rows are replicated for each salt. The sample only affects salting,
so the result is the same as that of a plain join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from threading import Lock
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import all_of
from tallyhouse.operators.parcels import flag_first_occurrences, join_packed
from tallyhouse.session import compute_task_count
from tallyhouse.sources.scratch import materialize

SAMPLE_FRACTION = 0.01

# Any key beyond this limit holds under 0.1% of the rows and is left to adaptive query execution (AQE).
_MAX_SALTED_KEYS = 1000

# Target number of rows per salt, as a fraction of an average shuffle partition.
_HOT_KEY_PARTITION_FRACTION = 0.05

# A key with at most this many sampled rows is never treated as hot.
_SAMPLING_NOISE_FLOOR = 20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the broadcast join threshold."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(size_in_bytes) <= sql_conf.autoBroadcastJoinThreshold()


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Detects hot values in the given key columns by sampling in a single pass on first use."""

    def __init__(self, df: DataFrame, keys: Iterable[str]):
        self._rows, self._keys = df, list(keys)
        self._measured: tuple[int, dict[str, dict[Any, int]]] | None = None
        self._lock = Lock()

    def salts(self, key: str) -> dict[Any, int]:
        """Return the salt count for each value of ``key`` that needs more than one salt."""
        return self._sample()[1][key]

    def estimated_rows(self) -> float:
        """Return the total row count, estimated from the sample."""
        return self._sample()[0] / SAMPLE_FRACTION

    def _sample(self) -> tuple[int, dict[str, dict[Any, int]]]:
        with self._lock:
            if self._measured is None:
                self._measured = self._measure()
        return self._measured

    def _measure(self) -> tuple[int, dict[str, dict[Any, int]]]:
        keys = self._keys
        sample_df = self._rows.select(keys).sample(SAMPLE_FRACTION, seed=0)
        counts_df = sample_df.groupingSets([[], *([key] for key in keys)], *keys).agg(
            F.count("*").alias("_rows")
        )
        top_counts = counts_df.orderBy(F.desc("_rows"), *keys).take(
            len(keys) * _MAX_SALTED_KEYS + 1
        )
        sample_size = max((row["_rows"] for row in top_counts), default=0)
        rows_per_salt = (
            sample_size
            * _HOT_KEY_PARTITION_FRACTION
            / _get_shuffle_partitions(self._rows)
        )
        hot_counts = [
            row
            for row in top_counts
            if row["_rows"] > max(rows_per_salt, _SAMPLING_NOISE_FLOOR)
        ]
        return sample_size, {
            key: {
                row[key]: math.ceil(row["_rows"] / rows_per_salt)
                for row in hot_counts
                if row[key] is not None
            }
            for key in keys
        }


def _salt_count(key: str, salt_counts: Mapping[Any, int]) -> Column:
    if not salt_counts:
        return F.lit(1)
    count_map = F.create_map(*map(F.lit, chain.from_iterable(salt_counts.items())))
    return F.when(F.col(key).isin(*salt_counts), count_map[F.col(key)]).otherwise(1)


def _assign_salt(key: str, num_salts: Column) -> Column:
    """Derive a salt from the partition ID, which spreads even duplicate rows and is stable across retries."""
    partition_id = F.spark_partition_id()
    # Null keys never match, so they can take any salt.
    return F.when(F.isnull(key), partition_id).otherwise(partition_id % num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def prune_lookup_table(
    lookup_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a lookup table to the keys in a small ``batch_df`` if the table is too large to broadcast.

    The batch's keys are materialized so that Spark knows their size. As long as they can be broadcast,
    the lookup table is scanned without a shuffle.
    """
    if fits_broadcast(lookup_df):
        return lookup_df
    return materialize(
        lookup_df.join(materialize(batch_df.select(key).distinct()), key, "semi")
    )


def look_up(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    hot_keys: HotKeys | None = None,
    packed: bool = False,
) -> DataFrame:
    """Left join ``df``, which may be skewed, to each table in ``lookups``, a mapping of join key to table.

    Share ``hot_keys`` between lookups on the same DataFrame to sample it only once.
    With ``packed``, rows are shuffled as compressed Parquet payloads, which suits many narrow rows.
    """
    joined_df = df
    hot_keys = hot_keys or HotKeys(df, lookups)
    for key, lookup_df in lookups.items():
        if fits_broadcast(lookup_df):
            joined_df = joined_df.join(lookup_df, key, "left")
        else:
            num_salts = _salt_count(key, hot_keys.salts(key))
            replicated_df = lookup_df.withColumn("_salt", _explode_salts(num_salts))
            salted_df = joined_df.withColumn("_salt", _assign_salt(key, num_salts))
            if (
                packed
                and salted_df.schema[key].dataType == replicated_df.schema[key].dataType
            ):
                num_tasks = compute_task_count(
                    df.sparkSession, hot_keys.estimated_rows()
                )
                joined_df = join_packed(
                    salted_df,
                    replicated_df,
                    key,
                    max(num_tasks, _get_shuffle_partitions(df)),
                )
            else:
                joined_df = salted_df.join(replicated_df, [key, "_salt"], "left").drop(
                    "_salt"
                )
    return joined_df


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``left_df``, which may be skewed on ``keys``, to ``right_df``, which has few rows per key.

    ``condition`` is an additional join predicate that may reference the non-key columns of both sides.
    """
    keys, salt_columns = list(keys), []
    if not fits_broadcast(right_df):
        # Equal values only produce the same hash if they have the same type.
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(left_df.schema[key].dataType) for key in keys)
        )
        left_df, right_df = (
            df.withColumn("_combined", key_hash) for df in (left_df, right_df)
        )
        num_salts = _salt_count(
            "_combined", HotKeys(left_df, ["_combined"]).salts("_combined")
        )
        left_df = left_df.withColumn(
            "_salt", _assign_salt("_combined", num_salts)
        ).drop("_combined")
        right_df = right_df.withColumn("_salt", _explode_salts(num_salts)).drop(
            "_combined"
        )
        salt_columns = ["_salt"]
    aliases = {key: f"_partner_{key}" for key in keys + salt_columns}
    keys_match = all_of(F.col(key) == F.col(alias) for key, alias in aliases.items())
    join_condition = keys_match if condition is None else keys_match & condition
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *salt_columns, *aliases.values()
    )


def left_join_skewed_right(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Left join ``left_df`` to ``right_df``, which may be skewed on ``key``.

    AQE can only split skewed partitions on the left side of a left join, so the right side needs salting.
    """
    salt_counts = (
        {} if fits_broadcast(right_df) else HotKeys(right_df, [key]).salts(key)
    )
    if not salt_counts:
        return left_df.join(right_df, key, "left")
    num_salts = _salt_count(key, salt_counts)
    salted_df = right_df.dropna(subset=key).withColumns(
        {"_salt": _assign_salt(key, num_salts), "_matched": F.lit(True)}
    )
    joined_df = left_df.withColumn("_salt", _explode_salts(num_salts)).join(
        salted_df, [key, "_salt"], "left"
    )
    # A hot key always has a match on the right side, so its unmatched replicas can be dropped.
    return joined_df.where(F.col("_matched") | (num_salts == 1)).drop(
        "_salt", "_matched"
    )


def flag_distinct_values(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    hot_keys: HotKeys,
    hot_key_column: str,
) -> DataFrame:
    """Replace each of ``columns`` with a flag that is true once per distinct non-null value for each ``key``.

    Counting the flags gives exact distinct counts from one packed shuffle into tasks of bounded size, whereas
    ``count_distinct`` would replicate every row per column and hash all replicas of an input split.
    ``hot_keys`` is looked up by ``hot_key_column``, which must be functionally dependent on a non-null key.

    Only rows with hot or null keys are replicated, once per counted column, and salted by that column's value.
    The other columns are null in the extra replicas, so aggregates that ignore nulls are unaffected.
    """
    num_tasks = compute_task_count(df.sparkSession, hot_keys.estimated_rows())
    num_salts = F.col("_salts")
    replica_index = F.col("_turn")
    replicated_df = df.withColumn(
        "_salts",
        F.when(F.isnull(key), num_tasks).otherwise(
            _salt_count(hot_key_column, hot_keys.salts(hot_key_column))
        ),
    ).withColumn(
        "_turn", _explode_salts(F.when(num_salts > 1, len(columns)).otherwise(1))
    )
    values = [
        F.when((num_salts == 1) | (replica_index == i), F.col(name))
        for i, name in enumerate(columns)
    ]
    salted_df = replicated_df.select(
        F.pmod(F.hash(*values), num_salts).alias("_salt"),
        key,
        *(
            F.when(replica_index == 0, F.col(name)).alias(name)
            for name in df.drop(key, hot_key_column, *columns).columns
        ),
        *(value.alias(name) for name, value in zip(columns, values)),
    )
    return flag_first_occurrences(salted_df, key, columns, num_tasks)
