"""Incremental loads that update stored tables between full refreshes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.model.silver import silver_customers, silver_sales
from tallyhouse.operators.modeling import merge_snapshot
from tallyhouse.operators.skew import look_up, prune_lookup_table
from tallyhouse.sources.files import child
from tallyhouse.sources.stored import KeyedTable, VersionedTable, Version


def merge_customer_export(
    customers_table: VersionedTable, export_df: DataFrame
) -> None:
    """Cleanse a full CRM export and merge it into the customer table, keeping surrogate keys stable.

    The first export initializes the table. Readers see the previous version until the merge commits.
    """
    existing_df = customers_table.read() if customers_table.versions() else None
    customers_table.replace(
        merge_snapshot(
            existing_df, silver_customers(export_df), "cst_id", "customer_key"
        )
    )


class KeyedSalesTable:
    """Cleansed order lines with their ``customer_key``, which is null until a late-arriving customer is loaded.

    Unmatched lines are stored in a separate partition, the table's last, so a backfill rewrites only them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.table = VersionedTable(spark, location)

    def store(self, raw_sales_df: DataFrame, customers_df: DataFrame) -> None:
        """Cleanse ``raw_sales_df``, look up its customer keys in ``customers_df`` and overwrite the table."""
        sales_df = silver_sales(raw_sales_df)
        keyed_df = look_up(sales_df, {"sls_cust_id": self._keys(customers_df)}).select(
            *sales_df.columns, "customer_key"
        )
        self.table.commit(*self._write(keyed_df.withColumn("backfilled", F.lit(False))))

    def backfill(self, customers_df: DataFrame) -> None:
        """Atomically backfill unmatched lines with the customer keys now available in ``customers_df``."""
        *matched_versions, unmatched_version = self.table.versions()
        unmatched_df = unmatched_version.read(self.spark).drop("customer_key")
        keyed_df = look_up(
            unmatched_df,
            {
                "sls_cust_id": prune_lookup_table(
                    self._keys(customers_df), unmatched_df, "sls_cust_id"
                )
            },
        )
        backfilled_df = keyed_df.withColumn(
            "backfilled", F.isnotnull("customer_key")
        ).select(unmatched_version.schema.names)
        self.table.commit(*matched_versions, *self._write(backfilled_df))

    @staticmethod
    def _keys(customers_df: DataFrame) -> DataFrame:
        return customers_df.select(F.col("cst_id").alias("sls_cust_id"), "customer_key")

    def _write(self, sales_df: DataFrame) -> list[Version]:
        state = F.when(F.isnull("customer_key"), "waiting").otherwise("settled")
        version = self.table.write(
            sales_df.withColumn("state", state), "", partition_by=["state"]
        )
        return [
            replace(
                version.partition(self.spark, f"state={name}", sales_df.schema),
                label=name,
            )
            for name in ("settled", "waiting")
        ]


class IncrementalSalesTable:
    """Cleansed order ``lines`` appended in batches, with a ``summary`` aggregated by order month."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.lines = VersionedTable(spark, child(location, "lines"))
        self.summary = KeyedTable(spark, child(location, "summary"), ["order_month"])

    def apply(self, batch_id: str, raw_sales_df: DataFrame) -> None:
        """Append a batch and upsert the summary rows of the affected months.

        Idempotent: each batch ID is appended only once, and monthly aggregates are recomputed from
        the stored lines. It is safe to reapply a batch after a failure at any point, or when in doubt.
        """
        period_columns = {
            "order_year": F.year("sls_order_dt"),
            "order_month": month_start("sls_order_dt"),
        }
        # Partitioning by year and sorting by month lets reads skip unaffected months, without creating a
        # small file for each month's few late-arriving lines. Rebalancing splits the skewed months.
        sorted_df = (
            silver_sales(raw_sales_df)
            .withColumns(period_columns)
            .hint("rebalance", "order_month")
            .sortWithinPartitions(*period_columns)
        )
        batch_version = self.lines.append(
            sorted_df, batch_id, partition_by=["order_year"]
        )
        self.summary.upsert(self._summarise_months_of(batch_version), batch_id)

    def _summarise_months_of(self, batch_version: Version) -> DataFrame:
        # Collecting is safe as the number of months is bounded, and only literals are pushed down to the scan.
        month_rows = (
            batch_version.read(self.spark).select("order_month").distinct().collect()
        )
        months = [month for (month,) in month_rows if month]
        years = {month.year for month in months}
        is_affected = F.col("order_year").isin(years) & F.col("order_month").isin(
            months
        )
        if len(months) < len(month_rows):
            is_affected |= F.isnull("order_year") & F.isnull("order_month")
        return (
            self.lines.read()
            .where(is_affected)
            .groupBy("order_month")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("sls_sales").alias("total_sales"),
                F.sum("sls_quantity").alias("total_quantity"),
                F.count_distinct("sls_ord_num").alias("total_orders"),
                F.count_distinct("sls_cust_id").alias("total_customers"),
            )
        )
