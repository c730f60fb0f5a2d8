"""SparkSession configuration and helpers for the warehouse jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from typing import Any, TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# These settings affect performance and skew handling, but not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Aggressively split partitions skewed by hot customer and product keys, even if it adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With over 2000 shuffle partitions, Spark would otherwise record skewed blocks at the average size.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Use a shuffled hash join when AQE finds small dimension partitions, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The jobs share many stages, and the default-sized codegen cache evicts their compiled code too soon.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# This many narrow rows take about 100 MB in a sort or a hash table.
ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> Generator[T, None, None]:
    """Run independent Spark jobs concurrently and yield their results in input order.

    If one fails, or the generator is closed early, the others are cancelled. The jobs inherit the
    caller's job group and tags, so cancelling the caller cancels them too.
    """
    sc = spark.sparkContext
    job_tag = f"tallyhouse-{uuid4().hex}"

    def run_with_tag(job: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return job()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for job in jobs
        ]
        try:
            for future in futures:
                yield future.result()
        finally:
            running = [
                future
                for future in futures
                if not future.cancel() and not future.done()
            ]
            while running:
                sc.cancelJobsWithTag(job_tag)
                running = wait(running, timeout=1).not_done


def compute_task_count(
    spark: SparkSession, rows: float, rows_per_task: int | None = None
) -> int:
    """Return a task count large enough to use all cores and bound the number of rows per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / (rows_per_task or ROWS_PER_TASK)),
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of metadata rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
