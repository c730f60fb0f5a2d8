"""Test that packed shuffles return the same rows as regular shuffles while writing far fewer bytes."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import gold
from tallyhouse.operators import parcels, skew
from tallyhouse.sources.stored import VersionedTable
from tests.support import count_rows_by_value, create_df

NUM_SALES_LINES = 100_000


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def sales(spark):
    return spark.range(0, NUM_SALES_LINES, 1, 2).selectExpr(
        "format_string('O%010d', id DIV 2) AS sls_ord_num",
        "format_string('P%08d', pmod(hash(id), 5000)) AS sls_prd_key",
        "pmod(xxhash64(id DIV 2), 5000) AS sls_cust_id",
        *(
            f"date_from_unix_date(int(id DIV 500)) AS sls_{name}_dt"
            for name in ("order", "ship", "due")
        ),
        *(f"pmod(hash(id), 100) AS sls_{name}" for name in ("sales", "price")),
        "1 AS sls_quantity",
    )


def get_shuffle_bytes(df: DataFrame) -> int:
    query_execution = df._jdf.queryExecution()
    query_execution.toRdd().count()
    total_bytes = 0
    plan_nodes = [query_execution.executedPlan()]
    while plan_nodes:
        node = plan_nodes.pop()
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
        plan_nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total_bytes


def test_fact_sales_lookups_shuffle_few_bytes_per_row(spark, sales):
    products_df = spark.range(5000).selectExpr(
        "id AS product_key", "format_string('P%08d', id) product_number"
    )
    customers_df = spark.range(5000).selectExpr(
        "id AS customer_key", "id AS customer_id"
    )
    assert (
        0
        < get_shuffle_bytes(gold.fact_sales(sales, products_df, customers_df))
        / NUM_SALES_LINES
        < 25
    )


def test_distinct_counts_shuffle_few_bytes_per_row(sales):
    key = "sls_cust_id"
    flagged_df = skew.flag_distinct_values(
        sales, key, ["sls_ord_num", "sls_prd_key"], skew.HotKeys(sales, [key]), key
    )
    assert 0 < get_shuffle_bytes(flagged_df) / NUM_SALES_LINES < 12


def test_versioned_table_uses_zstd_compression(spark, sales, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(sales)
    column_chunks = [
        pq.read_metadata(path).row_group(0).column(0)
        for path in tmp_path.rglob("*.parquet")
    ]
    assert {chunk.compression for chunk in column_chunks} == {"ZSTD"}


@pytest.mark.parametrize(
    "own, other", [("STRING", "STRING"), ("BIGINT", "BIGINT"), ("INT", "BIGINT")]
)
def test_packed_lookup_matches_left_join_for_hot_null_duplicate_and_unmatched_keys(
    spark, own, other
):
    df = spark.range(0, 30_000, 1, 12).selectExpr(
        f"CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS {own}) AS key",
        "nullif(id % 50, 3) AS amount",
    )
    lookup_rows = [
        (7, None, "again"),
        (8, 8, "8"),
        (None, 0, None),
        *((n, n, str(n)) for n in range(900)),
    ]
    lookup_df = create_df(spark, lookup_rows, "key INT, number BIGINT, name STRING")
    lookup_df = lookup_df.withColumn("key", F.col("key").cast(other))
    assert count_rows_by_value(
        skew.look_up(df, {"key": lookup_df}, packed=True)
    ) == count_rows_by_value(df.join(lookup_df, "key", "left"))


def test_packed_lookup_handles_empty_inputs(spark):
    df = create_df(spark, [(1, 2), (None, 3)], "key INT, a INT")
    lookup_df = create_df(spark, [(1, 4)], "key INT, b INT")
    unmatched_df = skew.look_up(df, {"key": lookup_df.where("b < 0")}, packed=True)
    assert count_rows_by_value(unmatched_df) == count_rows_by_value(
        [(1, 2, None), (None, 3, None)]
    )
    assert not count_rows_by_value(
        skew.look_up(df.where("a < 0"), {"key": lookup_df}, packed=True)
    )


def test_first_occurrences_are_flagged_once_when_block_spans_batches(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 100)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "nullif(id % 7, 0) AS key", "nullif(id % 90, 5) AS item", "0 AS _salt"
    )
    counts_df = (
        parcels.flag_first_occurrences(df, "key", ["item"], 2)
        .groupBy("key")
        .agg(F.count_if("item"))
    )
    assert count_rows_by_value(counts_df) == count_rows_by_value(
        df.groupBy("key").agg(F.count_distinct("item"))
    )
