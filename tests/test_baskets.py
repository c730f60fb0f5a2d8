"""Check that the number of pairs generated and counted per task does not grow with the number of baskets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse import session
from tallyhouse.operators import baskets
from tests.support import count_rows_by_value


@pytest.mark.parametrize("tile_size", [100, 10])
def test_pair_count_per_task_is_bounded(spark, monkeypatch, tile_size):
    original_tally = baskets._tally
    partition_sizes = []

    def tally_spy(pairs_df, *args):
        if not args:
            partition_sizes.extend(
                count_rows_by_value(pairs_df.select(F.spark_partition_id())).values()
            )
        return original_tally(pairs_df, *args)

    monkeypatch.setattr(baskets, "_tally", tally_spy)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10_000)
    basket_items_df = spark.range(0, 30_000, 1, 4).selectExpr("id DIV 30", "id % 30")
    pairs_df = baskets.find_frequent_pairs(basket_items_df, 3, tile_size)
    assert count_rows_by_value(pairs_df) == count_rows_by_value(
        (a, b, 1000, 1000, 1000, 1.0) for b in range(30) for a in range(b)
    )
    assert max(partition_sizes) < 25_000
