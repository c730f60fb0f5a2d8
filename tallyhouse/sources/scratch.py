"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.files import make_temporary_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is shared by all executors and deleted when the application exits."""
    return make_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"tallyhouse-{purpose}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared scratch storage as Parquet and read it back.

    The result survives executor loss. Unlike a checkpoint, it is columnar and has accurate size
    statistics, so downstream reads can prune columns and Spark broadcasts it only if it is small.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the aggregate ``metric`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]
