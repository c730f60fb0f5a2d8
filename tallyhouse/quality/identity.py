"""Identity resolution for customers with multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import match_key
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_null_safe


def resolve_customer_identities(customers_df: DataFrame) -> DataFrame:
    """Assign each CRM customer id to a group of ids connected by shared customer numbers.

    A reopened account can reuse the number of an earlier one, creating transitive links that
    deduplication by id cannot detect. ``group_id`` is the smallest id in the group.
    """
    numbers_df = customers_df.select(
        "cst_id", match_key("cst_key").alias("number")
    ).where(F.isnotnull("cst_id") & (F.col("number") != ""))
    # Link each id to the smallest id with the same number, giving one edge per record instead of per pair.
    shared_numbers_df = (
        numbers_df.groupBy("number")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .where(F.col("first_id") < F.col("last_id"))
    )
    edges_df = join_null_safe(
        numbers_df, shared_numbers_df, ["number"], "inner"
    ).select("cst_id", "first_id")

    non_root_df = connected_components(edges_df).toDF("cst_id", "group_id")
    group_sizes_df = non_root_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_df = join_null_safe(non_root_df, group_sizes_df, ["group_id"]).unionByName(
        group_sizes_df.withColumn("cst_id", F.col("group_id"))
    )
    ids_df = customers_df.select("cst_id").dropna().distinct()
    return ids_df.join(members_df, "cst_id", "left").select(
        "cst_id",
        F.coalesce("group_id", "cst_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
