"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_diff
from tallyhouse.model.star import Star
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

_FEATURE_COLUMNS = ("x", "y", "z")
_NUM_RESTARTS = 4


def _standardize_features(customers_df: DataFrame) -> tuple[list[Column], int]:
    """Return the features scaled to zero mean and unit variance, and the customer count."""
    raw_features = [
        F.col("recency").cast("double"),
        F.log1p("total_orders"),
        F.log1p(F.greatest("total_sales", F.lit(0))),
    ]
    num_customers, *stats = customers_df.agg(
        F.count("*"),
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in raw_features),
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(raw_features, stats)
    ]
    return scaled_features, num_customers


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Return the lowest-cost model over several seeds. Rows are deduplicated and weighted by count."""
    weighted_df = materialize(
        features_df.groupBy(*_FEATURE_COLUMNS)
        .agg(F.count("*").alias("weight"))
        .orderBy(*_FEATURE_COLUMNS)
    )
    train_df = weighted_df.select(
        array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features"), "weight"
    )
    fit_tasks = [
        partial(
            KMeans(k=k, weightCol="weight", seed=seed, maxIter=100, tol=0.01).fit,
            train_df,
        )
        for seed in range(_NUM_RESTARTS)
    ]
    return min(
        run_concurrently(features_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )


def cluster_customers(star: Star, num_clusters: int = 5) -> DataFrame:
    """Assign each customer with dated sales to the nearest k-means cluster."""
    rfm_metrics = {
        "recency": month_diff(F.max("order_date"), F.lit(star.as_of)),
        "total_orders": F.count_distinct("order_number"),
        "total_sales": F.sum("sales_amount"),
    }
    matched_df = (
        star.dated().per_customer("customer_key", **rfm_metrics).where("matched")
    )
    customers_df = materialize(matched_df.select("customer_key", *rfm_metrics))
    features, num_customers = _standardize_features(customers_df)
    if not num_customers:
        return customers_df.withColumn("cluster_id", F.lit(0))

    features_df = customers_df.withColumns(dict(zip(_FEATURE_COLUMNS, features)))
    model = _fit_kmeans(features_df, num_clusters)
    squared_distances = F.array(
        *(
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(_FEATURE_COLUMNS, centroid)
            )
            for centroid in sorted(
                centroid.tolist() for centroid in model.clusterCenters()
            )
        )
    )
    nearest_cluster = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return features_df.select(
        *customers_df.columns, nearest_cluster.cast("int").alias("cluster_id")
    )
