"""Twelve-month sales forecast per category, based on overall trend and seasonality.

Trend and seasonality are fitted to order line counts, which, unlike sales amounts, are robust to a
few expensive orders. The resulting curve is then scaled to each category's sales. All historical
months are used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_diff
from tallyhouse.model.star import Star
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize, materialize_with_metric

# Half-life of the exponential decay applied to historical months.
HALF_LIFE_MONTHS = 24

# Weighted sum of squared time offsets (in months squared) at which the fitted slope is shrunk by half.
# Three years of history yield over ten times this value, and a single year yields zero.
_SLOPE_REGULARIZATION = 150.0


def _weighted_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(F.col("weight") * value).over(window)


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    return F.try_divide(
        _weighted_sum(value, window),
        _weighted_sum(F.isnotnull(value).cast("int"), window),
    )


def _calendar_month_window() -> WindowSpec:
    return Window.partitionBy(F.pmod("month", 12))


def _build_weighted_months(
    sales_df: DataFrame, first_month: int, half_life: float
) -> DataFrame:
    """Build one row per historical ``month`` with ``lines`` and ``weight``, plus twelve future months.

    Months are down-weighted until the cumulative line count reaches a typical month's volume. This
    keeps the empty years between an early outlier date and the start of real sales from skewing the fit.
    """
    month = F.col("month")
    lines = F.col("lines").cast("double")
    global_window = Window.partitionBy()
    typical_lines = F.try_divide(
        F.sum(lines * lines).over(global_window), F.sum(lines).over(global_window)
    )
    ramp_up = F.least(
        F.try_divide(F.sum(lines).over(Window.orderBy(month)), typical_lines),
        F.lit(1.0),
    )
    return (
        sales_df.sparkSession.range(first_month, 12)
        .toDF("month")
        .join(
            sales_df.groupBy("month").agg(F.sum("lines").alias("lines")),
            "month",
            "left",
        )
        .withColumn("lines", F.when(month < 0, F.zeroifnull(lines)))
        .withColumn("weight", F.when(month < 0, ramp_up**3 * 2 ** (month / half_life)))
    )


def _with_trend(months_df: DataFrame, series: Column) -> DataFrame:
    """Add a linear ``trend`` for ``series``, estimating the slope year over year per calendar month."""
    value = F.col("value")
    time = F.col("time")
    global_window = Window.partitionBy()
    centered_df = months_df.withColumns(
        {"value": series, "time": F.when(F.isnotnull(series), F.col("month"))}
    )
    centered_df = centered_df.withColumn(
        "offset", time - _weighted_mean(time, _calendar_month_window())
    )
    sum_sq = _weighted_sum(F.col("offset") ** 2, global_window)
    slope = (
        _weighted_sum(F.col("offset") * value, global_window)
        * sum_sq
        / (sum_sq**2 + _SLOPE_REGULARIZATION**2)
    )
    fitted = _weighted_mean(value, global_window) + slope * (
        F.col("month") - _weighted_mean(time, global_window)
    )
    return centered_df.withColumn("trend", F.greatest(fitted, F.lit(0.0)))


def _with_expected_lines(months_df: DataFrame) -> DataFrame:
    """Add ``expected`` lines as trend times seasonal index. The windows process only one row per month."""
    seasonal_index = F.try_divide(
        *(
            _weighted_sum(F.col(name), _calendar_month_window())
            for name in ("lines", "trend")
        )
    )
    seasonal_df = _with_trend(months_df, F.col("lines")).withColumn(
        "season", F.coalesce(seasonal_index, F.lit(1.0))
    )
    # The first fit is biased by seasonality at the ends of the series, so refit on deseasonalized values.
    refitted_df = _with_trend(seasonal_df, F.try_divide("lines", "season"))
    return refitted_df.withColumn("expected", F.col("trend") * F.col("season"))


def forecast_category_sales(
    star: Star, year: int, half_life: float = HALF_LIFE_MONTHS
) -> DataFrame:
    """Return monthly forecast and actual sales in ``year`` for each category with earlier sales.

    The model is fitted on all months before ``year``; months without sales count as zero.
    """
    year_start = F.lit(date(year, 1, 1))
    # Months are indexed from January of ``year``, so historical months are negative.
    month = F.col("month")
    order_month = month_diff(year_start, "order_date").alias("month")
    sales_df = (
        star.dated()
        .per_product(
            "category",
            by=[order_month],
            sales=F.sum("sales_amount"),
            lines=F.count("*"),
        )
        .groupBy("category", "month")
        .agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"))
    )
    sales_df, first_month = materialize_with_metric(
        sales_df, F.least(F.min(month), F.lit(0))
    )

    curve_df = _with_expected_lines(
        _build_weighted_months(sales_df, first_month, half_life)
    )
    growth = F.try_divide(
        "expected", _weighted_sum(F.col("expected"), Window.partitionBy())
    )
    curve_df = materialize(curve_df.select("month", "weight", growth.alias("growth")))
    horizon_df = (
        sales_df.where(month < 0)
        .join(curve_df, "month")
        .groupBy("category")
        .agg(F.sum(F.col("weight") * F.col("sales")).alias("weighted_sales"))
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .join(curve_df, "month")
    )
    forecast = F.greatest(F.col("weighted_sales") * F.col("growth"), F.lit(0.0))
    return join_null_safe(horizon_df, sales_df, ["category", "month"]).select(
        "category",
        F.add_months(year_start, month).alias("forecast_month"),
        F.zeroifnull("sales").alias("actual_sales"),
        F.round(forecast, 2).alias("forecast_sales"),
    )
