"""Predict the probability that a customer makes a repeat purchase within a year."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.star import Star
from tallyhouse.sources.scratch import materialize, materialize_with_metric

_FEATURE_COLUMNS = ("idle_days", "recent_months", "earlier_months")


def _build_order_histories(star: Star, year: int) -> DataFrame:
    """Aggregate each customer's last order before ``year - 1`` and ``year``, and active months per year."""
    order_date = F.col("order_date")
    month_bit = F.call_function("shiftleft", F.lit(1), F.month(order_date))
    last_orders = {
        f"last_before_{yr}": F.max(F.when(order_date < date(yr, 1, 1), order_date))
        for yr in (year - 1, year)
    }
    active_months = {
        f"months_in_{yr}": F.bit_count(
            F.bit_or(F.when(F.year(order_date) == yr, month_bit).otherwise(0))
        )
        for yr in range(year - 3, year + 1)
    }
    customers_df = star.dated().per_customer(
        "customer_key", **last_orders, **active_months
    )
    return materialize(customers_df.where("matched"))


def _build_examples(history_df: DataFrame, year: int) -> DataFrame:
    """Build features as of the start of ``year``, and the label, for customers with earlier orders."""
    last_order = F.col(f"last_before_{year}")
    return history_df.where(last_order.isNotNull()).select(
        "customer_key",
        last_order.alias("last_order"),
        F.datediff(F.lit(date(year, 1, 1)), last_order).alias("idle_days"),
        F.col(f"months_in_{year - 1}").alias("recent_months"),
        F.col(f"months_in_{year - 2}").alias("earlier_months"),
        (F.col(f"months_in_{year}") > 0).alias("bought_again"),
    )


def _feature_expressions() -> list[Column]:
    return [
        F.log1p(F.col("idle_days") / 365),
        F.log1p("recent_months"),
        F.log1p("earlier_months"),
    ]


def _fit_logistic_regression(examples_df: DataFrame) -> tuple[float, list[float]]:
    """Fit a logistic regression on ``_feature_expressions`` and return its intercept and coefficients."""
    # Collapse identical features and labels into weighted rows. Day and month counts have low
    # cardinality, so the rows fit in one partition; sorting them makes the fit deterministic.
    columns = (*_FEATURE_COLUMNS, "bought_again")
    grouped_df = (
        examples_df.groupBy(*columns)
        .count()
        .repartition(1)
        .sortWithinPartitions(*columns)
    )
    class_counts = [
        F.sum(F.when(F.col("bought_again") == label, F.col("count")))
        for label in (True, False)
    ]
    weighted_df, (num_positive, num_negative) = materialize_with_metric(
        grouped_df, F.array(*class_counts)
    )
    if not (num_positive and num_negative):
        # Fitting needs both classes. Fall back to smoothed prior log-odds that decrease with idle time.
        return math.log(((num_positive or 0) + 1) / ((num_negative or 0) + 1)), [
            -1.0,
            0.0,
            0.0,
        ]
    train_df = weighted_df.select(
        array_to_vector(F.array(*_feature_expressions())).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(train_df)
    return model.intercept, model.coefficients.toArray().tolist()


def predict_repeat_purchase(star: Star, year: int) -> DataFrame:
    """Return each existing customer's probability of ordering in ``year``, and the actual outcome.

    The model is trained on the previous year's examples, so orders from ``year`` onward cannot leak
    into training and ``bought_again`` is a valid holdout label.
    """
    history_df = _build_order_histories(star, year)
    intercept, coefficients = _fit_logistic_regression(
        _build_examples(history_df, year - 1)
    )
    log_odds = intercept + sum(
        weight * feature
        for weight, feature in zip(coefficients, _feature_expressions())
    )
    return _build_examples(history_df, year).select(
        "customer_key",
        "last_order",
        "bought_again",
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )
