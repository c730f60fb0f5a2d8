"""Streaming table sinks with exactly-once semantics.

Each sink stores its table and checkpoint under one location. Restarting with the same location
resumes from the checkpoint.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.files import child
from tallyhouse.sources.stored import BatchTable, KeyedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store, unless the session already configures a provider.

    State grows with the number of customers, and Spark's default provider keeps it all on the JVM heap.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


class Sink(ABC):
    """Base class for writing a streaming DataFrame to a table with checkpointing."""

    def __init__(self, stream: DataFrame, location: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.table_folder = child(location, "table")
        self.checkpoint_folder = child(location, "checkpoint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with ``trigger_interval`` (e.g. '1 minute'), or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer().option("checkpointLocation", self.checkpoint_folder)
        with _use_rocksdb_state_store(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


class AppendSink(Sink):
    """Applies ``convert`` to each micro-batch and appends the result. Replayed batches are skipped."""

    def __init__(
        self,
        stream: DataFrame,
        location: str,
        convert: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        reading_session: SparkSession | None = None,
    ):
        super().__init__(stream, location)
        self.table = BatchTable(reading_session or self.spark, self.table_folder)
        self.convert = convert
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        try:
            return self.table.read()
        except FileNotFoundError:
            return self.convert(
                self.table.spark.createDataFrame([], self.stream.schema)
            )

    def _writer(self) -> DataStreamWriter:
        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.append(
                self.convert(batch_df), f"batch {batch_id}", self.partition_by
            )

        return self.stream.writeStream.foreachBatch(append_batch)


class UpsertSink(Sink):
    """Upserts the rows of a streaming aggregation that changed in each micro-batch.

    Batches contain running totals rather than deltas, so replaying one after a restart is idempotent.
    Setting ``retained_states`` enables cleanup of superseded folders; see ``KeyedTable``.
    """

    def __init__(
        self,
        stream: DataFrame,
        location: str,
        key_columns: Sequence[str],
        retained_states: int | None = None,
    ):
        super().__init__(stream, location)
        self.table = KeyedTable(
            self.spark, self.table_folder, key_columns, retained_states
        )

    def read(self) -> DataFrame:
        if self.table.versions():
            return self.table.read()
        return self.spark.createDataFrame([], self.stream.schema)

    def _writer(self) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(batch_df, f"batch {batch_id}")

        return self.stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
