"""Cleansing steps. Each takes a DataFrame first, so they chain with ``DataFrame.transform``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_from_int
from tallyhouse.functions.numbers import int_div
from tallyhouse.functions.rules import has_invalid_measures
from tallyhouse.functions.text import NOT_AVAILABLE, decode, has_prefix, standardize
from tallyhouse.operators.ordering import add_group_lead, add_group_row_number


class KeyPart(NamedTuple):
    """A substring of a composite key, beginning at the 1-based position ``start``.

    Without ``length`` it extends to the end of the key. ``swap`` is an (old, new) separator replacement.
    """

    start: int
    length: int | None = None
    swap: tuple[str, str] | None = None

    def of(self, key: str) -> Column:
        length = None if self.length is None else F.lit(self.length)
        part = F.substr(key, F.lit(self.start), length)
        return F.replace(part, *map(F.lit, self.swap)) if self.swap else part


def _latest_first_order(recency_cols: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(name) for name in recency_cols]


def dedup_latest(
    rows: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per non-null key, ordered by ``recency_cols`` descending with nulls last.

    Spark keeps one row per key in each task before the shuffle, so a hot key does not cause skew.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(
        *_latest_first_order(recency_cols)
    )
    ranked_df = rows.dropna(subset=list(keys)).withColumn(
        "_rank", F.row_number().over(latest_first_window)
    )
    return ranked_df.where(F.col("_rank") == 1).drop("_rank")


def rank_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    recency_cols: Sequence[str],
    output_col: str = "flag_last",
) -> DataFrame:
    """Number the rows of each key, latest first. Row 1 is the one ``dedup_latest`` keeps."""
    return add_group_row_number(
        rows, keys, _latest_first_order(recency_cols), output_col
    )


def trim_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from ``columns``."""
    return rows.withColumns({name: F.trim(name) for name in columns})


def map_codes(
    rows: DataFrame,
    column: str,
    labels: Mapping[str, str],
    default: str = NOT_AVAILABLE,
) -> DataFrame:
    """Map a fixed set of codes to labels. Null and unknown codes become ``default``."""
    return rows.withColumn(column, decode(column, labels, default))


def standardize_values(
    rows: DataFrame,
    column: str,
    spellings: Mapping[str, str],
    default: str = NOT_AVAILABLE,
) -> DataFrame:
    """Standardize known spellings and keep other values. Null and empty values become ``default``."""
    return rows.withColumn(column, standardize(column, spellings, default))


def split_composite_key(
    rows: DataFrame, column: str, parts: Mapping[str, KeyPart]
) -> DataFrame:
    """Split a key into named columns. Every part reads the original key, even if one overwrites it."""
    return rows.withColumns({name: part.of(column) for name, part in parts.items()})


def fill_missing(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with per-column defaults."""
    return rows.fillna(dict(defaults))


def derive_validity(
    rows: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Rebuild validity date ranges so each version ends the day before its key's next version starts.

    ``end_col`` is overwritten, and is null for the latest version of each key.
    """
    versions_df = add_group_lead(
        rows, keys, [start_col, *tie_breakers], start_col, "_next_start"
    )
    return versions_df.withColumns(
        {
            start_col: F.col(start_col).cast("date"),
            end_col: F.date_sub(F.col("_next_start").cast("date"), 1),
        }
    ).drop("_next_start")


def parse_int_dates(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse yyyyMMdd integers as dates. Invalid values become null."""
    date_exprs = {name: date_from_int(name) for name in columns}
    # least(x, x) repeats the expression so that Spark's codegen moves it to its own method. Inlined,
    # a few of these make the scan loop too large for the JVM to optimise (measured at 3x the runtime).
    return rows.withColumns(
        {name: F.least(expr, expr) for name, expr in date_exprs.items()}
    )


def repair_measures(
    rows: DataFrame, amount: str, quantity: str, price: str, flag: str | None = None
) -> DataFrame:
    """Recompute an invalid amount from the price, and an invalid price from the amount.

    Both repairs read the original values, so a row with two invalid measures can remain inconsistent.
    ``flag`` names an optional boolean column that is true if either value changed.
    """
    old_amount = F.col(amount).cast("bigint")
    old_price = F.col(price).cast("bigint")
    expected_amount = F.col(quantity) * F.abs(old_price)
    new_amount = F.coalesce(expected_amount, F.when(old_amount > 0, old_amount))
    new_price = F.when(old_price > 0, old_price).otherwise(
        int_div(old_amount, quantity)
    )
    columns = {amount: new_amount, price: new_price}
    if flag:
        columns[flag] = ~(
            new_amount.eqNullSafe(old_amount) & new_price.eqNullSafe(old_price)
        )
    return rows.withColumns(columns)


def strip_prefix(rows: DataFrame, column: str, prefix: str) -> DataFrame:
    """Remove one leading occurrence of ``prefix`` from a key, ignoring case."""
    stripped = F.substr(column, F.lit(len(prefix) + 1))
    return rows.withColumn(
        column, F.when(has_prefix(column, prefix), stripped).otherwise(rows[column])
    )


def remove_separator(rows: DataFrame, column: str, separator: str = "-") -> DataFrame:
    """Remove every ``separator`` from a key."""
    return rows.withColumn(column, F.replace(column, F.lit(separator)))


def null_future_dates(rows: DataFrame, column: str, as_of: date) -> DataFrame:
    """Set dates after ``as_of`` to null."""
    return rows.withColumn(column, F.when(F.col(column) <= as_of, F.col(column)))


def preview_repairs(
    rows: DataFrame, amount: str, quantity: str, price: str
) -> DataFrame:
    """Return distinct invalid measure combinations with original (``old_<name>``) and repaired values."""
    old_amount_col = f"old_{amount}"
    old_price_col = f"old_{price}"
    return (
        rows.where(has_invalid_measures(amount, quantity, price))
        .select(amount, quantity, price)
        .distinct()
        .withColumns({old_amount_col: F.col(amount), old_price_col: F.col(price)})
        .transform(repair_measures, amount, quantity, price)
        .select(old_amount_col, quantity, old_price_col, amount, price)
        .orderBy(amount, quantity, price, old_amount_col, old_price_col)
    )


def preview_mapping(
    rows: DataFrame, column: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each distinct ``raw_value`` of a column with its ``mapped_value`` after ``transform``."""
    distinct_df = rows.select(column).distinct().withColumn("raw_value", F.col(column))
    return transform(distinct_df).select(
        "raw_value", F.col(column).alias("mapped_value")
    )
