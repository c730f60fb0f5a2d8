"""Session configuration for reads that depend on line order within each file split."""

from __future__ import annotations

from pyspark.sql import SparkSession


def create_single_split_session(
    spark: SparkSession, split_bytes: int | None = None
) -> SparkSession:
    """Create a copy of the session that reads at most one file split per task.

    Large files are still split by ``split_bytes``, which defaults to the session's ``maxPartitionBytes``.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    split_size = split_bytes or spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_size))
    session.conf.set("spark.sql.files.openCostInBytes", str(split_size))
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session
