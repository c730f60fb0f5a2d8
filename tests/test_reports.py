"""Tests that reports compute exact distinct counts with bounded partition sizes and no row expansion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse import session
from tallyhouse.analytics import queries
from tallyhouse.operators import skew
from tests.support import count_rows_by_value


def test_distinct_values_of_hot_and_null_keys_are_flagged_once_in_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2000)
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "CASE WHEN id % 7 = 0 THEN 0 WHEN id % 7 > 1 THEN id % 3000 END AS key",
        "IF(id % 501 = 0, NULL, string(id DIV 20)) AS ticket",
        "nullif(id % 900, 5) AS buyer",
        "id AS amount",
    )
    flagged_df = skew.flag_distinct_values(
        df, "key", ["ticket", "buyer"], skew.HotKeys(df, ["key"]), "key"
    )
    actual_df = flagged_df.groupBy("key").agg(
        F.count_if("ticket"), F.count_if("buyer"), F.sum("amount")
    )
    expected_df = df.groupBy("key").agg(
        F.count_distinct("ticket"), F.count_distinct("buyer"), F.sum("amount")
    )
    assert count_rows_by_value(actual_df) == count_rows_by_value(expected_df)
    assert (
        max(count_rows_by_value(flagged_df.select(F.spark_partition_id())).values())
        < 6000
    )
