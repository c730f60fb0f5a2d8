"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tallyhouse
from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.common.arrays import lengths_to_offsets, find_run_offsets
from tallyhouse.sources.files import child, create_file
from tallyhouse.sources.scratch import create_scratch_folder

# Intermediate arrays are about ten times the size of the input text, so limit the batch size.
DEFAULT_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_ship_lock = Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(tallyhouse.__file__).parent
    archive_name = f"{package_dir.name}.zip"
    with _ship_lock:
        # If the package is not a directory, it was already imported from a shipped archive.
        if package_dir.is_dir() and not any(
            path.endswith(f"/{archive_name}") for path in sc.listFiles
        ):
            path = child(create_scratch_folder(spark, "library"), archive_name)
            create_file(spark, path, _zip_package(package_dir))
            sc.addPyFile(path)


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    """Estimate each row's size as the length of its string or binary value plus a fixed overhead."""
    return pc.binary_length(values).fill_null(0).to_numpy() + 64


def slice_by_bytes(
    values: pa.Array, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> list[slice]:
    """Return slices of about ``batch_bytes`` bytes each. Oversized values are never split."""
    offsets = find_run_offsets(
        lengths_to_offsets(_estimate_row_bytes(values))[:-1] // batch_bytes
    )
    return [slice(start, stop) for start, stop in pairwise(offsets.tolist())]


def rebatch(
    batches: Iterable[pa.RecordBatch],
    column: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Batches:
    """Regroup rows into batches of about ``batch_bytes`` of ``column``, regardless of input batching."""
    pending, current_batch_id, bytes_seen = [], 0, 0
    for batch in batches:
        byte_offsets = bytes_seen + lengths_to_offsets(
            _estimate_row_bytes(batch[column])
        )
        batch_ids = byte_offsets[:-1] // batch_bytes
        bytes_seen = byte_offsets[-1]
        for start, stop in pairwise(find_run_offsets(batch_ids).tolist()):
            if pending and batch_ids[start] != current_batch_id:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            current_batch_id = batch_ids[start]
    if pending:
        yield pa.concat_batches(pending)


def map_column(
    column: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a string or binary column as an Arrow UDF, in chunks of about ``batch_bytes``."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[chunk]) for chunk in slice_by_bytes(values, batch_bytes)]
        )

    ship_library(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], vector_size: int
) -> np.ndarray:
    """Sum the vectors that ``func`` returns for each batch. Only the total is collected to the driver."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(func, batches), np.zeros(vector_size))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums_df = map_batches(df, sum_partition, "place long, value double")
    sums = partial_sums_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(vector_size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
