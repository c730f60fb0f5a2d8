"""Evaluate the ML models against simple baselines on the holdout year."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.learning import queries
from tallyhouse.sources.schemas import FEED_SCHEMAS, SALES
from tests.support import (
    count_rows_by_value,
    run_reference_sql,
    collect_rows,
    write_snapshot,
)

TEST_YEAR = 2023


@pytest.fixture(params=["snapshot", "odd_snapshot"])
def folder(request):
    return request.getfixturevalue(request.param)


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points, num_runs=30):
    """Return the lowest cost across repeated k-means++ runs with k=5."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        distances = np.empty((len(points), 0))
        for _ in range(5):
            weights = distances.min(axis=1, initial=1e9)
            centroid = rng.choice(points, p=weights / weights.sum())
            distances = np.column_stack(
                [distances, ((points - centroid) ** 2).sum(axis=1)]
            )
        for _ in range(40):
            distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def assert_good_clusters(customers_pdf: pd.DataFrame):
    spending = customers_pdf.total_sales.fillna(0).clip(lower=0)
    features = np.column_stack(
        [
            customers_pdf.recency,
            np.log1p(customers_pdf.total_orders),
            np.log1p(spending),
        ]
    )
    features = features[:, np.ptp(features, axis=0) > 0]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers_pdf.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    distances = squared_distances_to_centroids(features, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(features)), labels].sum() <= 1.2 * best_kmeans_cost(
        features
    )


def test_clustering_returns_five_clusters_for_two_dense_groups(spark, tmp_path):
    amounts = [base + offset for base in (10**6, 10**9) for offset in range(60)]
    snapshot_dir = write_snapshot(
        tmp_path,
        crm_cust_info=[(amount, *[None] * 6) for amount in amounts],
        crm_sales_details=[("O", "P", n, 20230101, 0, 0, n, 1, n) for n in amounts],
    )
    assert_good_clusters(queries.cluster_customers(spark, snapshot_dir).toPandas())


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repeat_purchase_model_beats_recency_and_constant_baselines(spark, snapshot):
    predictions_pdf = queries.predict_repeat_purchase(spark, snapshot).toPandas()
    labels = predictions_pdf.bought_again
    recency_auc = compute_roc_auc(pd.to_datetime(predictions_pdf.last_order), labels)
    assert compute_roc_auc(predictions_pdf.probability, labels) > recency_auc
    assert ((predictions_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)


def compute_forecast_errors(spark, snapshot_dir) -> tuple[float, float]:
    """Validate the forecast rows and return the total absolute errors as (forecast, baseline).

    The baseline predicts each category's mean monthly sales over the training period.
    """
    train_totals = Counter()
    actual_sales = Counter()
    first_month = date.max
    monthly_sales_sql = """
        SELECT category, date_trunc('month', order_date)::DATE, sum(sales_amount)::BIGINT
        FROM result GROUP BY ALL
    """
    for category, month, sales in collect_rows(
        run_reference_sql("dated_sales", snapshot_dir, monthly_sales_sql)
    ):
        first_month = min(first_month, month)
        actual_sales[category, month] = sales or 0
        if month.year < TEST_YEAR:
            train_totals[category] += sales or 0
    num_train_months = (TEST_YEAR - first_month.year) * 12 - first_month.month + 1

    rows = collect_rows(queries.forecast_category_sales(spark, snapshot_dir))
    expected_keys = [
        (category, date(TEST_YEAR, month, 1))
        for category in train_totals
        for month in range(1, 13)
    ]
    assert count_rows_by_value(row[:3] for row in rows) == count_rows_by_value(
        (*key, actual_sales[key]) for key in expected_keys
    )
    assert all(0 <= row[3] < float("inf") for row in rows)
    return (
        sum(abs(forecast - sales) for _, _, sales, forecast in rows),
        sum(
            abs(train_totals[category] / num_train_months - sales)
            for category, _, sales, _ in rows
        ),
    )


def test_forecast_extrapolates_linear_trend_and_seasonality(spark, tmp_path):
    def get_line_count(year, month):
        return (20 + (year - 2020) * 12 + month) * (2 if month in (6, 7) else 1)

    sales = [
        ("O", "P", 1, year * 10_000 + month * 100 + 1, 0, 0, 10, 1, 10)
        for year in (2020, 2021, 2022)
        for month in range(1, 13)
        for _ in range(get_line_count(year, month))
    ]
    forecast_df = queries.forecast_category_sales(
        spark, write_snapshot(tmp_path, **{SALES: sales})
    )
    expected = [10 * get_line_count(TEST_YEAR, month) for month in range(1, 13)]
    assert [row[3] for row in sorted(collect_rows(forecast_df))] == pytest.approx(
        expected, rel=0.01
    )


def forecast_june_sales(
    spark, snapshot_dir, *extra_sales, years=range(2014, 2023)
) -> float:
    """Return the June forecast given 20 sales lines per month plus any extra (order_date, amount) lines."""
    base_sales = [
        (year * 10_000 + month * 100 + 1, 10)
        for year in years
        for month in range(1, 13)
    ] * 20
    sales = [
        ("O", "P", 1, order_date, 0, 0, amount, 1, amount)
        for order_date, amount in [*base_sales, *extra_sales]
    ]
    return sorted(
        collect_rows(
            queries.forecast_category_sales(
                spark, write_snapshot(snapshot_dir, **{SALES: sales})
            )
        )
    )[5][3]


def test_forecast_uses_full_sales_history(spark, tmp_path):
    assert forecast_june_sales(spark, tmp_path / "plain") == 200
    assert forecast_june_sales(spark, tmp_path / "old", (20140601, 50_000)) > 250


def test_forecast_is_robust_to_outlier_date(spark, tmp_path):
    assert forecast_june_sales(
        spark, tmp_path, (16000101, 10), years=[2021, 2022]
    ) == pytest.approx(200, rel=0.03)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.predict_repeat_purchase, ["bought_again"]),
        (queries.forecast_category_sales, ["actual_sales"]),
    ],
)
def test_holdout_year_does_not_leak_into_models(
    spark, small_snapshot, tmp_path, query, outcome
):
    tables = {
        name: collect_rows(pq.read_table(f"{small_snapshot}/{name}.parquet"))
        for name in FEED_SCHEMAS
    }
    tables[SALES] = [row for row in tables[SALES] if (row[3] or 0) < TEST_YEAR * 10_000]
    without_holdout_df = query(spark, write_snapshot(tmp_path, **tables))
    assert count_rows_by_value(
        without_holdout_df.drop(*outcome)
    ) == count_rows_by_value(query(spark, small_snapshot).drop(*outcome))
