"""Run the ML models on a snapshot folder. Predictions cover the last full year before ``as_of``,
which is held out from training so that they can be evaluated against actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import clusters, forecast, repeat_purchase
from tallyhouse.model.star import read_star
from tallyhouse.sources.snapshot import DEFAULT_AS_OF


def cluster_customers(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and total sales."""
    return clusters.cluster_customers(read_star(spark, folder, as_of))


def predict_repeat_purchase(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each existing customer's purchase probability and actual outcome for the holdout year."""
    return repeat_purchase.predict_repeat_purchase(
        read_star(spark, folder, as_of), as_of.year - 1
    )


def forecast_category_sales(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly forecast and actual sales per category for the holdout year."""
    return forecast.forecast_category_sales(
        read_star(spark, folder, as_of), as_of.year - 1
    )
