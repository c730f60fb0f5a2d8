"""Generic data quality checks. Each returns the violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column, rules
from tallyhouse.functions.labels import all_of
from tallyhouse.functions.text import has_prefix
from tallyhouse.operators.joins import flag_membership
from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.sources.scratch import materialize

ReferencedKeysProvider = Callable[[str], DataFrame]


def _count_by_key(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count``."""
    keys_not_null = all_of(F.isnotnull(key) for key in keys)
    return _count_by_key(df, keys, "row_count").where(
        (F.col("row_count") > 1) | ~keys_not_null
    )


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated values, including null, with their ``duplicate_count``."""
    return _count_by_key(df, [key], "duplicate_count").where(
        F.col("duplicate_count") > 1
    )


def check_whitespace(
    df: DataFrame, columns: Iterable[str], side: str = "either"
) -> DataFrame:
    """Return rows with space-padded values on the given ``side``: 'leading', 'trailing' or 'either'."""
    return df.where(rules.is_padded(columns, side))


def check_referential_integrity(
    df: DataFrame,
    value: ColumnOrName,
    reference_df: DataFrame,
    null_aware: bool = False,
) -> DataFrame:
    """Return rows whose non-null ``value`` is missing from the single-column ``reference_df``.

    Nulls in ``reference_df`` are ignored by default. With ``null_aware``, any such null makes the
    result empty, as in SQL's NOT IN.
    """
    if null_aware and not reference_df.where(reference_df[0].isNull()).isEmpty():
        return df.limit(0)
    flagged_df = flag_membership(
        df.where(as_column(value).isNotNull()), value, reference_df, "_listed"
    )
    return flagged_df.where(~F.col("_listed")).drop("_listed")


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null or negative."""
    return df.where(rules.is_missing_or_negative(column))


def check_validity_order(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return rows whose end date precedes their start date."""
    return check_date_sequence(df, start_col, [end_col])


def check_int_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return rows with a yyyyMMdd integer that is not a valid date."""
    return df.where(rules.has_invalid_date(columns))


def check_date_sequence(
    df: DataFrame, first_col: str, later_cols: Iterable[str]
) -> DataFrame:
    """Return rows where any date in ``later_cols`` precedes ``first_col``."""
    return df.where(rules.is_out_of_sequence(first_col, later_cols))


def check_measures(
    df: DataFrame, amount: str, quantity: str, price: str, distinct: bool = False
) -> DataFrame:
    """Return rows with invalid measures or, with ``distinct``, each combination's ``line_count``."""
    invalid_df = df.where(rules.has_invalid_measures(amount, quantity, price))
    return (
        _count_by_key(invalid_df, [amount, quantity, price], "line_count")
        if distinct
        else invalid_df
    )


def check_key_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Return rows whose key starts with ``prefix``, ignoring case."""
    return df.where(has_prefix(column, prefix))


def check_date_range(
    df: DataFrame, column: str, min_date: date, max_date: date
) -> DataFrame:
    """Return rows whose date is before ``min_date`` or after ``max_date``."""
    return df.where(rules.is_out_of_range(column, min_date, max_date))


def flag_matched_keys(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    get_referenced_keys: ReferencedKeysProvider | None = None,
) -> DataFrame:
    """Add a ``<key>_found`` flag for each foreign key, true if the value exists in its dimension.

    When a dimension is too large to broadcast, only the fact table's distinct keys are shuffled to
    join it. The fact rows are then checked against the small set of orphan keys.
    ``get_referenced_keys`` can supply the distinct keys if the fact table is expensive to read twice.
    """
    flagged_df = fact_df
    for key, dimension_df in dimensions.items():
        dimension_keys_df = dimension_df.select(key)
        flag_col = f"{key}_found"
        if fits_broadcast(dimension_keys_df):
            flagged_df = flag_membership(flagged_df, key, dimension_keys_df, flag_col)
        else:
            fact_keys_df = (
                get_referenced_keys(key)
                if get_referenced_keys
                else fact_df.select(key).distinct()
            )
            flagged_df = flag_membership(
                flagged_df,
                key,
                materialize(fact_keys_df.join(dimension_keys_df, key, "anti")),
                "_dangles",
            )
            flagged_df = flagged_df.withColumn(
                flag_col, F.isnotnull(key) & ~F.col("_dangles")
            ).drop("_dangles")
    return flagged_df


def check_fact_orphans(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    get_referenced_keys: ReferencedKeysProvider | None = None,
) -> DataFrame:
    """Return fact rows with an unmatched foreign key, including the ``flag_matched_keys`` flags."""
    all_keys_found = all_of(F.col(f"{key}_found") for key in dimensions)
    return flag_matched_keys(fact_df, dimensions, get_referenced_keys).where(
        ~all_keys_found
    )
