"""Row-level data quality rules. Each predicate is true for rows that violate the rule."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_from_int
from tallyhouse.functions.labels import any_of

_TRIM_FUNCTIONS = {"leading": F.ltrim, "trailing": F.rtrim, "either": F.trim}


def is_padded(columns: Iterable[str], side: str = "either") -> Column:
    """Flag rows where any column has spaces on the given side: 'leading', 'trailing' or 'either'."""
    if side not in _TRIM_FUNCTIONS:
        raise ValueError(f"side must be one of {list(_TRIM_FUNCTIONS)}, not {side!r}")
    return any_of(F.col(name) != _TRIM_FUNCTIONS[side](name) for name in columns)


def is_missing_or_negative(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) < 0)


def is_out_of_sequence(first_column: str, later_columns: Iterable[str]) -> Column:
    """Flag rows where ``first_column`` is after any of ``later_columns``. Nulls are ignored."""
    return F.col(first_column) > reduce(F.least, map(F.col, later_columns))


def is_out_of_range(column: str, low: date, high: date) -> Column:
    """Flag values outside the inclusive range from ``low`` to ``high``."""
    return ~F.col(column).between(low, high)


def has_invalid_date(columns: Iterable[str]) -> Column:
    """Flag rows where any yyyyMMdd column is non-null but not a valid date."""
    return any_of(
        F.col(name).isNotNull() & date_from_int(name).isNull() for name in columns
    )


def has_invalid_measures(amount: str, quantity: str, price: str) -> Column:
    """Flag rows where a measure is null or non-positive, or the amount isn't quantity times price."""
    units = F.col(quantity).cast("bigint")
    unit_price = F.col(price)
    # try_multiply returns null on bigint overflow, so those rows are flagged as invalid.
    is_valid = (
        (units > 0)
        & (unit_price > 0)
        & (F.col(amount) == F.try_multiply(units, unit_price))
    )
    return ~is_valid.eqNullSafe(True)
