"""Helpers for combining conditions and building CASE WHEN labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def first_match(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first true condition, or ``default``. Null conditions count as false."""
    if not cases:
        return F.lit(default)
    case_expr = F.when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def label_by_sign(
    value: Column, positive: str, negative: str, otherwise: str
) -> Column:
    """Label ``value`` by its sign; zero and null map to ``otherwise``."""
    return first_match([(value > 0, positive), (value < 0, negative)], otherwise)
