"""Integer arithmetic for monetary amounts. Division truncates toward zero and rounding is exact."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

# The 18 fractional digits are summed in three groups of six. Wider sums would need slow decimal types.
_DIGIT_GROUP = 10**6


def int_div(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a bigint truncated toward zero, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def int_avg(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Average the non-null values of a group or window, truncating toward zero."""
    total, count = F.sum(value), F.count(value)
    if over is not None:
        total, count = total.over(over), count.over(over)
    return int_div(total, count)


def round_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide integers or decimals exactly, rounding half away from zero.

    Returns a decimal, or null if the divisor is zero.
    """
    two = F.lit(2).cast("decimal(1,0)")
    scale = 10**places
    magnitude = int_div(
        two * F.abs(dividend) * scale + F.abs(divisor), two * F.abs(divisor)
    )
    signed = F.when((dividend < 0) != (divisor < 0), -magnitude).otherwise(magnitude)
    return signed.cast("decimal(19,0)") / scale


def format_percent(part: Column, total: Column) -> Column:
    """Format ``part / total`` as a percentage with two decimal places, such as '40.00%'."""
    return F.concat(F.format_number(round_ratio(part, total, 4) * 100, 2), F.lit("%"))


def _to_decimal(integer: Column) -> Column:
    return integer.cast("decimal(19,0)")


def mean_ratio(dividend: ColumnOrName, divisor: ColumnOrName, places: int) -> Column:
    """Aggregate per-row ratios into a rounded mean, skipping nulls and zero divisors.

    A floating-point mean can round a tie either way, depending on row order. Instead, the integer
    and fractional parts are summed as integers, with fractions truncated to 18 digits. The maximum
    truncation error is then added back, so that exact ties always round away from zero.
    """
    quotient = int_div(dividend, divisor)
    remainder = F.nullifzero(F.try_mod(dividend, divisor))
    scale = _to_decimal(F.lit(_DIGIT_GROUP**3))
    fraction = int_div(_to_decimal(remainder) * scale, divisor)
    total = F.sum(quotient) * scale
    for factor in (1, _DIGIT_GROUP, _DIGIT_GROUP**2):
        total += (
            _to_decimal(
                F.zeroifnull(F.sum(int_div(fraction, F.lit(factor)) % _DIGIT_GROUP))
            )
            * factor
        )
    adjusted_total = F.when(total < 0, total - F.count(quotient)).otherwise(
        total + F.count(quotient)
    )
    return round_ratio(adjusted_total, F.count(quotient) * scale, places).cast("double")
