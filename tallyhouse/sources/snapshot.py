"""Readers for snapshots: folders that store each raw table as a ``<table>.parquet`` file or folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.sources.files import child
from tallyhouse.sources.schemas import FEED_SCHEMAS, SNAPSHOT_SCHEMAS

# Snapshot queries compute age and recency against a fixed date so that results are reproducible.
DEFAULT_AS_OF = date(2024, 1, 1)

FILES_PER_BATCH = 1000

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """A mapping of table names to DataFrames, each loaded on first access."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(f"no table {name!r} among {list(self._tables)}")
        if self._tables[name] is None:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def table_path(folder: str, name: str) -> str:
    return child(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(table_path(folder, name))


def read_bronze(spark: SparkSession, folder: str) -> Tables:
    """Return the six raw tables of a snapshot, loaded lazily."""
    return LazyTables(FEED_SCHEMAS, partial(read_table, spark, folder))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that accepts files arriving out of order."""
    # The default maxFileAge would skip files modified more than a week before the newest file.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # The file stream source rejects a single-file path but accepts a glob that matches only that file.
    pattern = child(folder, f"{{{name}}}.parquet")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SNAPSHOT_SCHEMAS[name])
        .parquet(pattern)
    )
