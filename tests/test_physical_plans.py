"""Tests for the physical plan properties that determine whether queries scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import breakdowns, estimates, rankings, segments, trends
from tallyhouse.analytics import queries as analytics
from tallyhouse.model import gold
from tallyhouse.model import queries as model
from tallyhouse.model.star import read_star
from tallyhouse.operators.checks import check_fact_orphans
from tallyhouse.operators.joins import flag_membership
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans import queries as loads
from tallyhouse.plans.incremental import IncrementalSalesTable
from tallyhouse.quality import profiles
from tallyhouse.quality import queries as quality
from tallyhouse.sources.schemas import SALES
from tests.support import count_rows_by_value, get_executed_plan, create_df


@pytest.fixture
def scaled_down_skew_limits(configure):
    """Use Spark's default AQE skew handling, with size thresholds scaled down for the test data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def skewed_key(remainder: int):
    """Return a key column with one hot key on a third of the rows and thousands of other keys."""
    return F.when(F.col("id") % 3 == remainder, 0).otherwise(F.col("id") % 5000)


def test_fact_partitions_are_balanced_without_aqe(spark, many_partitions, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    sales = spark.range(0, 60_000, 1, 8).select(
        F.md5(F.col("id").cast("string")).alias("sls_ord_num"),
        skewed_key(0).cast("string").alias("sls_prd_key"),
        skewed_key(1).alias("sls_cust_id"),
        *(F.lit(1).alias(f"sls_{name}") for name in ("sales", "quantity", "price")),
        *(
            F.current_date().alias(f"sls_{name}_dt")
            for name in ("order", "ship", "due")
        ),
    )
    products = spark.range(5000).selectExpr(
        "id AS product_key", "string(id) AS product_number"
    )
    customers = spark.range(5000).selectExpr("id AS customer_key", "id AS customer_id")
    fact = gold.fact_sales(sales, products, customers)
    assert (
        max(count_rows_by_value(fact.select(F.spark_partition_id())).values())
        < 60_000 / 6
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*_salt", get_executed_plan(fact)))
        == 4
    )


@pytest.mark.usefixtures("scaled_down_skew_limits")
def test_aqe_splits_skewed_partitions_in_join_to_aggregate(spark):
    fact = spark.range(0, 60_000, 1, 8).select(
        F.md5(F.col("id").cast("string")),
        skewed_key(0).alias("a"),
        skewed_key(1).alias("b"),
    )
    for key in "ab":
        fact = flag_membership(
            fact, key, spark.range(4990).repartition(3), f"{key}_found"
        )
    assert get_executed_plan(fact).count("skew=true") == 2


def test_orphan_check_does_not_shuffle_fact_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    fact = spark.range(60_000).select(skewed_key(0).alias("a"))
    orphans = check_fact_orphans(fact, {"a": spark.range(4990).toDF("a")})
    assert count_rows_by_value(orphans.select("a")) == count_rows_by_value(
        fact.where("a >= 4990")
    )
    assert re.findall(r"\w+Join", get_executed_plan(orphans)) == ["BroadcastHashJoin"]


def test_cleansing_sales_needs_no_shuffle(spark, small_snapshot):
    assert "Exchange" not in get_executed_plan(
        model.silver_sales(spark, small_snapshot)
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(
    spark, small_snapshot
):
    plan = get_executed_plan(model.silver_customers(spark, small_snapshot))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_snapshot):
    plan = get_executed_plan(quality.check_product_cost(spark, small_snapshot))
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan
    plan = get_executed_plan(analytics.order_date_range(spark, small_snapshot))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<sls_order_dt:int>"]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query",
    [
        model.fact_sales,
        analytics.report_customers,
        analytics.customer_revenue_concentration,
    ],
)
def test_query_does_not_force_broadcast_or_single_partition(
    spark, small_snapshot, query
):
    plan = get_executed_plan(query(spark, small_snapshot))
    assert "Broadcast" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "analysis",
    [
        estimates.monthly_sketches,
        rankings.fewest_order_customers,
        lambda star: profiles.reconcile_layers(
            create_df(star.lines.sparkSession, [(None,) * 9], SALES), star
        ),
    ],
)
def test_sales_lines_are_aggregated_before_any_shuffle(
    spark, snapshot, configure, analysis
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "12k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    nodes = get_executed_plan(analysis(read_star(spark, snapshot))).splitlines()
    scan_indices = [
        index
        for index, node in enumerate(nodes)
        if "FileScan" in node and "sls_" in node
    ]
    assert scan_indices
    for scan_index in scan_indices:
        assert "Aggregate" in next(
            node
            for node in nodes[scan_index::-1]
            if re.search("Aggregate|Exchange", node)
        )


@pytest.mark.usefixtures("many_partitions")
def test_star_schema_samples_sales_lines_once(spark, small_snapshot, monkeypatch):
    measure, sampled = HotKeys._measure, []
    monkeypatch.setattr(
        HotKeys,
        "_measure",
        lambda self: sampled.append(self._rows.columns) or measure(self),
    )
    segments.segment_sales_matrix(read_star(spark, small_snapshot))
    assert sum("sales_amount" in columns for columns in sampled) == 1


def test_incremental_load_reads_only_affected_periods(spark, tmp_path, monkeypatch):
    def create_batch(*order_dates):
        return create_df(
            spark,
            [("O", "P", 1, order_date, 0, 0, 10, 1, 10) for order_date in order_dates],
            SALES,
        )

    table = IncrementalSalesTable(spark, str(tmp_path))
    plans = []
    table.apply("first", create_batch(20210105, 20230105, 20230205))
    monkeypatch.setattr(
        table.summary,
        "upsert",
        lambda monthly_df, _: plans.append(get_executed_plan(monthly_df)),
    )
    table.apply("late", create_batch(20230106, 0))
    assert re.search(r"PartitionFilters: \[[^]]*order_year#\d+ = 2023", plans[0])
    assert re.search(r"PushedFilters: \[[^]]*order_month,2023-01-01", plans[0])


def test_materialized_star_joins_only_for_attributes_and_after_aggregation(
    spark, small_snapshot
):
    star = read_star(spark, small_snapshot).frozen()
    assert "Join" not in get_executed_plan(trends.sales_by_year(star))
    _, plan_below_join = get_executed_plan(breakdowns.revenue_by_category(star)).split(
        "Join"
    )
    assert "partial_sum(sales_amount" in plan_below_join


@pytest.mark.usefixtures("many_partitions")
def test_customers_are_shuffled_once_for_both_erp_tables(spark, small_snapshot):
    plan = get_executed_plan(
        read_star(spark, small_snapshot).customers.rows("birth_date", "country")
    )
    assert plan.count("Exchange hashpartitioning(_key") == 3
