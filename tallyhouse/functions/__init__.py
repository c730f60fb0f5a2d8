"""Shared column expressions for the warehouse's arithmetic, date and string logic.

They use only built-in Spark functions and return the same result with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def materialize_column(value: ColumnOrName) -> Column:
    """Evaluate ``value`` once per row. Spark would otherwise inline it into every filter that uses it."""
    return F.explode_outer(F.array(value))
