"""Date expressions. Ages and lifespans count calendar boundaries crossed, not elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

# Days per month in a non-leap year, indexed by month number. Index 0 is a placeholder.
_MONTH_LENGTHS = "array(0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"


def date_from_int(column: str) -> Column:
    """Convert an eight-digit yyyyMMdd integer to a date, or null if it is invalid.

    The date parts are extracted arithmetically, which is over ten times faster than string parsing.
    """
    n = f"`{column.replace('`', '``')}`"
    year = f"{n} div 10000"
    month = f"int({n} div 100 % 100)"
    day = f"{n} % 100"
    is_regular_day = f"{day} > 0 AND {day} <= get({_MONTH_LENGTHS}, {month})"
    # February 29 in a year divisible by 4, excluding centuries not divisible by 400.
    is_leap_day = f"{n} % 40000 = 229 AND ({n} % 1000000 <> 229 OR {n} % 4000000 = 229)"
    is_valid = (
        f"{n} >= 10000101 AND {n} <= 99991231 AND ({is_regular_day} OR {is_leap_day})"
    )
    # Pass a null year for invalid dates so that make_date returns null instead of raising an error.
    return F.expr(f"make_date(if({is_valid}, {year}, NULL), {month}, {day})")


def date_to_int(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the year boundaries between ``start`` and ``end``: 31 December to 1 January is 1."""
    return F.year(end) - F.year(start)


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between ``start`` and ``end``: 31 January to 1 February is 1."""
    return year_diff(start, end) * 12 + F.month(end) - F.month(start)
