"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes its contents first, so a failed load would lose the data. Instead,
each write goes to a new folder and becomes visible only once a numbered commit file references it.
Readers get snapshot isolation. Cleanup is opt-in, and each table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_null_safe, union_all
from tallyhouse.sources.files import (
    qualify_path,
    child,
    create_text_file,
    exists,
    list_folder_names,
    make_folder,
    read_text,
    remove_folder,
)

# Maximum number of upserts that can accumulate before compaction is triggered.
MAX_PENDING_UPSERTS = 10


@dataclass(frozen=True)
class Version:
    """A data folder with its schema, write metrics and the label of its run, batch or delivery."""

    folder: str
    schema: StructType
    label: str
    counts: Mapping[str, int | None] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.folder)

    def partition(self, spark: SparkSession, name: str, schema: StructType) -> Version:
        """Return one partition, such as 'status=accepted', creating its folder if it received no rows."""
        folder = child(self.folder, name)
        make_folder(spark, folder)
        return Version(folder, schema, self.label)

    def to_json(self) -> dict[str, Any]:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Version:
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})


class CommitLog:
    """An append-only log of small, sequentially numbered JSON files, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = child(path, "_commits")

    def latest(self) -> Any:
        """Return the latest record, or None if the log is empty."""
        count = self._count()
        return (
            json.loads(read_text(self.spark, self._file(count - 1))) if count else None
        )

    def records(self) -> list[Any]:
        """Return all records in commit order. Uses a Spark job because streams produce many commits."""
        if not exists(self.spark, self._file(0)):
            return []
        commits_df = self.spark.read.text(child(self.folder, "*.json")).select(
            "_metadata.file_name", "value"
        )
        return [json.loads(text) for _, text in sorted(commits_df.collect())]

    def add(self, record: Any) -> None:
        create_text_file(self.spark, self._file(self._count()), json.dumps(record))

    def _file(self, number: int) -> str:
        return child(self.folder, f"{number:010d}.json")

    def _count(self) -> int:
        """Count commits by binary search, since a stream produces too many to list on every batch."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._file(number))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2,
            hi=upper_bound - 1,
            key=is_missing,
        )


class VersionedTable:
    """A table that supports full overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, str(path))
        self._commits = CommitLog(spark, self.path)

    def versions(self) -> list[Version]:
        """Return the versions in the current table state, oldest first. Empty before the first commit."""
        return [Version.from_json(item) for item in self._commits.latest() or []]

    def find(self, label: str) -> Version | None:
        """Return the active version committed under ``label``, or None."""
        return next(
            (version for version in self.versions() if version.label == label), None
        )

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return (
            self._combine(versions)
            if len(versions) > 1
            else versions[0].read(self.spark)
        )

    def write(
        self,
        df: DataFrame,
        label: str,
        measures: Mapping[str, Column] | None = None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Write an uncommitted version, collecting ``row_count`` and ``measures`` during the write."""
        folder = child(self.path, f"version={uuid4()}")
        measures = {"row_count": F.count("*"), **(measures or {})}
        observation = Observation()
        observed_df = df.observe(
            observation, *(metric.alias(name) for name, metric in measures.items())
        )
        observed_df.write.partitionBy(list(partition_by)).parquet(
            folder, compression="zstd"
        )
        return Version(folder, df.schema, label, observation.get)

    def commit(self, *versions: Version) -> None:
        """Commit ``versions`` as the table's complete contents."""
        self._commits.add([version.to_json() for version in versions])

    def replace(self, df: DataFrame, label: str = "") -> None:
        self.commit(self.write(df, label))

    def append(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> Version:
        """Append ``df`` idempotently, skipping the write if ``label`` is already committed."""
        version = self.find(label)
        if version is None:
            version = self.write(df, label, partition_by=partition_by)
            self.commit(*self.versions(), version)
        return version

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded versions and uncommitted writes, for a retention job to delete."""
        referenced_names = {
            name for version in self.versions() for name in version.folder.split("/")
        }
        folder_names = [
            name
            for name in list_folder_names(self.spark, self.path)
            if name.startswith("version=")
        ]
        return [
            child(self.path, name)
            for name in folder_names
            if name not in referenced_names
        ]

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        schema = versions[-1].schema
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(version.folder for version in versions)).select(
            schema.names
        )


class BatchTable(VersionedTable):
    """An append-only table of micro-batches. Each commit lists only its own folder, so it stays small."""

    def versions(self) -> list[Version]:
        return [
            Version.from_json(item)
            for record in self._commits.records()
            for item in record
        ]

    def append(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> Version:
        """Append ``df``, skipping the write if ``label`` matches the latest batch (a replay)."""
        latest_commit = self._commits.latest()
        if latest_commit and latest_commit[0]["label"] == label:
            return Version.from_json(latest_commit[0])
        version = self.write(df, label, partition_by=partition_by)
        self.commit(version)
        return version

    def replace(self, df: DataFrame, label: str = "") -> None:
        raise TypeError("a table of batches only grows")


class KeyedTable(VersionedTable):
    """A table with one row per key. Upserts write only the changed rows, which are merged on read.

    Compaction is size-tiered: a version is rewritten only with newer ones of comparable total size, so
    small upserts don't rewrite a large table. If ``retained_states`` is set, only that many recent states
    stay readable: folders written by this instance are deleted once no retained state references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        retained_states: int | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._states: deque[set[str]] = deque(maxlen=retained_states)
        self._own_folders: set[str] = set()

    def upsert(self, changes_df: DataFrame, label: str) -> None:
        """Upsert ``changes_df``, which must have unique keys. Retrying the latest upsert is idempotent."""
        new_versions = [self.write(changes_df, label)]
        versions = self.versions() + new_versions
        if len(versions) > MAX_PENDING_UPSERTS + 1:
            compaction_start = _find_compaction_start(
                [version.counts["row_count"] for version in versions]
            )
            new_versions.append(
                self.write(self._combine(versions[compaction_start:]), label)
            )
            versions[compaction_start:] = new_versions[-1:]
        self.commit(*versions)
        if self._states.maxlen:
            self._remove_superseded(new_versions, versions)

    def _remove_superseded(
        self, new_versions: Sequence[Version], active_versions: Sequence[Version]
    ) -> None:
        self._own_folders.update(version.folder for version in new_versions)
        self._states.append({version.folder for version in active_versions})
        for folder in self._own_folders.difference(*self._states):
            remove_folder(self.spark, folder)
            self._own_folders.remove(folder)

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        base_df, *upsert_dfs = (version.read(self.spark) for version in versions)
        changes_df = union_all(
            df.withColumn("_turn", F.lit(seq_no))
            for seq_no, df in enumerate(upsert_dfs)
        )
        latest_record = F.max_by(F.struct(*base_df.columns), "_turn").alias("_newest")
        latest_changes_df = (
            changes_df.groupBy(*self.keys).agg(latest_record).select("_newest.*")
        )
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(latest_changes_df)


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest version no larger than all newer ones combined, else the second-to-last."""
    candidates = (
        index
        for index, size in enumerate(sizes[:-1])
        if size <= sum(sizes[index + 1 :])
    )
    return next(candidates, len(sizes) - 2)
