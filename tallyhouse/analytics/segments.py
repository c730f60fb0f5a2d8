"""Customer and product segmentation rules and per-segment aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.breakdowns import breakdown
from tallyhouse.functions.dates import month_diff, year_diff
from tallyhouse.functions.labels import first_match
from tallyhouse.model.star import Star
from tallyhouse.operators.skew import look_up
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Segmentation:
    """Segment thresholds, in months, years of age and whole currency units."""

    loyal_months: int = 12
    vip_spending: int = 5000
    age_limits: Sequence[int] = (20, 30, 40, 50)
    mid_range_sales: int = 10_000
    high_performer_sales: int = 50_000
    cost_limits: Sequence[int] = (100, 500, 1000)

    def customer_segment(self, lifespan_months: Column, spending: Column) -> Column:
        is_loyal = lifespan_months >= self.loyal_months
        return first_match(
            [
                (is_loyal & (spending > self.vip_spending), "VIP_customer"),
                (is_loyal & spending.isNotNull(), "Regular_customer"),
            ],
            "new_customer",
        )

    def age_group(self, age: Column) -> Column:
        """Bucket ages into groups. A null age falls into the oldest group."""
        bounds = self.age_limits
        buckets = [(age < high, f"{low}-{high - 1}") for low, high in pairwise(bounds)]
        return first_match(
            [(age < bounds[0], f"under {bounds[0]}"), *buckets],
            f"{bounds[-1]} and above",
        )

    def product_segment(self, sales: Column) -> Column:
        return first_match(
            [
                (sales > self.high_performer_sales, "High-Performer"),
                (sales >= self.mid_range_sales, "Mid-Range"),
            ],
            "Low-Performer",
        )

    def cost_range(self, cost: Column) -> Column:
        """Bucket costs into inclusive ranges. A cost on a shared boundary goes to the lower range."""
        bounds = self.cost_limits
        buckets = [(cost <= high, f"{low}-{high}") for low, high in pairwise(bounds)]
        return first_match(
            [(cost < bounds[0], f"Below {bounds[0]}"), *buckets], f"above {bounds[-1]}"
        )


DEFAULT_SEGMENTATION = Segmentation()


def lifespan_months() -> Column:
    """Return an aggregate counting month boundaries between a group's first and last order dates."""
    return month_diff(F.min("order_date"), F.max("order_date"))


def product_cost_segments(
    star: Star, segments: Segmentation = DEFAULT_SEGMENTATION
) -> DataFrame:
    """Count current products per cost range."""
    products = star.products.rows("cost").withColumn(
        "cost_range", segments.cost_range(F.col("cost"))
    )
    return breakdown(products, "cost_range", total_products=F.count("*"))


def customer_segments(
    star: Star, segments: Segmentation = DEFAULT_SEGMENTATION
) -> DataFrame:
    """Count customers per segment. Unlike in the customer report, spending includes undated lines.

    Unmatched lines are segmented together as a single null customer, which is excluded from the count.
    """
    activity = star.per_customer(
        "customer_key",
        spending=F.sum("sales_amount"),
        first=F.min("order_date"),
        last=F.max("order_date"),
    )
    segment = segments.customer_segment(
        month_diff(F.min("first"), F.max("last")), F.sum("spending")
    )
    customers = activity.groupBy("customer_key").agg(segment.alias("customer_segment"))
    return breakdown(
        customers, "customer_segment", total_customer=F.count("customer_key")
    )


def segment_sales_matrix(
    star: Star, segments: Segmentation = DEFAULT_SEGMENTATION
) -> DataFrame:
    """Aggregate sales by customer segment, age group and product segment, as labelled in the reports."""
    star = star.dated()
    sales = F.sum("sales_amount")

    def build_customer_labels() -> DataFrame:
        segment = segments.customer_segment(lifespan_months(), sales)
        age_group = segments.age_group(year_diff("birth_date", F.lit(star.as_of)))
        customers = star.per_customer(
            "customer_key", "birth_date", customer_segment=segment
        )
        labelled = customers.where("matched").withColumn("age_group", age_group)
        return materialize(labelled.drop("matched", "birth_date"))

    def build_product_labels() -> DataFrame:
        products = star.per_product(
            "product_key", product_segment=segments.product_segment(sales)
        )
        return materialize(products.where("matched").drop("matched"))

    # There is one label row per dimension row, so joining the lines to them yields the fact table's grain.
    products, customers = run_concurrently(
        star.lines.sparkSession, [build_product_labels, build_customer_labels]
    )
    return (
        look_up(
            star.lines,
            {star.products.link: products, star.customers.link: customers},
            star.hot_keys,
        )
        .dropna(subset=["product_segment", "customer_segment"])
        .groupBy("customer_segment", "age_group", "product_segment")
        .agg(
            sales.alias("total_sales"),
            F.count_distinct("order_number").alias("total_orders"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.count_distinct("product_key").alias("total_products"),
        )
    )
