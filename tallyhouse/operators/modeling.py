"""Dimension table operators: surrogate keys, source precedence, current versions and change tracking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import first_match
from tallyhouse.functions.text import NOT_AVAILABLE, match_key
from tallyhouse.operators.ordering import SortOrder, add_global_row_number
from tallyhouse.operators.skew import left_join_skewed_right
from tallyhouse.sources.scratch import materialize_with_metric


def assign_surrogate_key(
    rows: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a gapless surrogate key column in ``order_by`` order, starting at ``after`` + 1.

    The numbered rows are materialized, so the keys are stable across reads of the result.
    """
    numbered_df = add_global_row_number(rows, order_by, output_col)
    return numbered_df.select(
        (F.col(output_col) + after).alias(output_col), *rows.columns
    )


def enrich(
    rows: DataFrame,
    key: str,
    details: DataFrame | Sequence[DataFrame],
    details_key: str,
) -> DataFrame:
    """Left join ``details`` on a string key, ignoring case and trailing spaces.

    Unmatched rows are kept, and a row with several matches is repeated for each. Multiple ``details``
    tables are joined in sequence and share a single shuffle of ``rows``.
    """
    rows = rows.withColumn("_key", match_key(key))
    for details_df in [details] if isinstance(details, DataFrame) else details:
        rows = left_join_skewed_right(
            rows,
            details_df.withColumn("_key", match_key(details_key)).drop(details_key),
            "_key",
        )
    return rows.drop("_key")


def resolve_by_precedence(
    rows: DataFrame,
    source_cols: Sequence[str],
    output_col: str,
    missing_value: str = NOT_AVAILABLE,
) -> DataFrame:
    """Add ``output_col`` with the first value in ``source_cols`` that is not null or ``missing_value``."""
    candidates = [
        F.when(F.col(source) != missing_value, F.col(source)) for source in source_cols
    ]
    return rows.withColumn(output_col, F.coalesce(*candidates, F.lit(missing_value)))


def filter_current_versions(rows: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, those with a null ``end_col``."""
    return rows.where(F.col(end_col).isNull())


def _outer_join_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key with ``old`` and ``new`` structs, null where that side lacks the key."""

    def pack_values(rows: DataFrame, struct_col: str) -> DataFrame:
        return rows.select(key, F.struct(*rows.drop(key).columns).alias(struct_col))

    return pack_values(old_df, "old").join(pack_values(new_df, "new"), key, "full")


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys 'inserted', 'deleted' or 'updated' between two snapshots with unique keys."""
    column_diffs = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in new_df.drop(key).columns
    ]
    changed_columns = F.concat_ws(",", *column_diffs)
    change_type = first_match(
        [
            (F.isnull("old"), "inserted"),
            (F.isnull("new"), "deleted"),
            (changed_columns != "", "updated"),
        ]
    )
    return (
        _outer_join_snapshots(old_df, new_df, key)
        .withColumn("change_type", change_type)
        .dropna(subset="change_type")
        .withColumn(
            "changed_columns",
            F.when(F.col("change_type") == "updated", changed_columns),
        )
        .select(key, "change_type", "changed_columns")
    )


def merge_snapshot(
    target_df: DataFrame | None, snapshot_df: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Upsert a full snapshot with unique keys into a table, preserving its surrogate keys.

    Existing rows are updated, and new rows get surrogate keys above the current maximum. Rows missing
    from the snapshot are soft-deleted: they keep their values, with ``is_active`` false.
    ``target_df`` is None on the initial load.
    """
    if target_df is None:
        return assign_surrogate_key(
            snapshot_df.withColumn("is_active", F.lit(True)), [key], surrogate_key
        )
    value_cols = snapshot_df.drop(key).columns
    old_values = F.struct(*(F.col("old")[name].alias(name) for name in value_cols))
    merged_df = (
        _outer_join_snapshots(target_df, snapshot_df, key)
        .withColumn("latest", F.coalesce("new", old_values))
        .select(
            f"old.{surrogate_key}",
            key,
            "latest.*",
            F.isnotnull("new").alias("is_active"),
        )
    )
    merged_df, max_key = materialize_with_metric(merged_df, F.max(surrogate_key))
    new_rows_df = merged_df.where(F.isnull(surrogate_key)).drop(surrogate_key)
    inserted_df = assign_surrogate_key(
        new_rows_df, [key], surrogate_key, after=max_key or 0
    )
    return merged_df.where(F.isnotnull(surrogate_key)).unionByName(inserted_df)
