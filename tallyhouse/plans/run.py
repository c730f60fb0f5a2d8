"""Load run orchestration: write tables, publish them in order, and record the results in the load log."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyhouse.session import run_concurrently, create_summary_df
from tallyhouse.sources.files import child, create_text_file, exists, read_text
from tallyhouse.sources.stored import Version
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"

_RUN_METADATA_FOLDER = "runs"
_LOG_FOLDER = "load_log"
_LOG_SCHEMA = (
    "run_id STRING, started_at TIMESTAMP, layer STRING, table_name STRING, status STRING,"
    " row_count BIGINT, rejected_count BIGINT, seconds DOUBLE, error STRING"
)

# Writes a new table version without publishing it.
TableWriter = Callable[[], Version]


@dataclass
class TableLoad:
    """Result of one table load. 'skipped' means an earlier attempt of this run already loaded the table."""

    layer: str
    table_name: str
    status: str = LOADED
    started_at: datetime = field(default_factory=partial(datetime.now, UTC))
    seconds: float = 0.0
    version: Version | None = None
    error: Exception | None = None

    @property
    def counts(self) -> Mapping[str, int | None]:
        return self.version.counts if self.version else {}

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Add a step's duration to this result, and record any exception instead of raising it."""
        start = time.monotonic()
        try:
            yield
        except Exception as error:
            self.status, self.error = FAILED, error
        self.seconds += time.monotonic() - start


class LoadError(RuntimeError):
    """Raised when a table load fails. ``loads`` holds the preceding results, then the failed one."""

    def __init__(self, results: list[TableLoad]):
        failed = results[-1]
        super().__init__(
            f"loading {failed.layer}.{failed.table_name} failed: {failed.error}"
        )
        self.loads = results


class LoadRun:
    """A resumable set of table loads. Restarting with the same run id skips completed tables."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        self._companions: dict[tuple[str, str], tuple[str, Version]] = {}

    def noted(self, name: str) -> str | None:
        """Return the metadata stored under ``name`` by any attempt of this run, or None."""
        path = self._note_file(name)
        return read_text(self.spark, path) if exists(self.spark, path) else None

    def pin(self, name: str, value: object) -> None:
        """Persist a setting, and raise ``ValueError`` if the run resumes with a different value."""
        pinned_value = self._once(name, lambda: str(value))
        if pinned_value != str(value):
            raise ValueError(
                f"run {self.run_id} began with {name} {pinned_value} and cannot go on with {value}"
            )

    def stage(self, layer: str, name: str, writer: TableWriter) -> Version:
        """Write a table once per run id. A resumed run reuses the completed output folder."""
        version_json = self._once(
            f"{layer}.{name}", lambda: json.dumps(writer().to_json())
        )
        return Version.from_json(json.loads(version_json))

    def write(self, layer: str, name: str, df: DataFrame, **options) -> Version:
        """Write ``df`` as this run's version of a table; see ``StoredTable.write``."""
        return self.warehouse.table(layer, name).write(df, self.run_id, **options)

    def publish_with(
        self, layer: str, name: str, companion_layer: str, version: Version
    ) -> None:
        """Register ``version`` to be published in ``companion_layer`` only when ``layer.name`` is published."""
        self._companions[layer, name] = companion_layer, version

    def load(self, layer: str, writers: Mapping[str, TableWriter]) -> list[TableLoad]:
        """Overwrite the given tables of a layer. A failure cancels the writes of subsequent tables."""
        with closing(self.prepare(layer, writers)) as prepared:
            return self.publish(prepared)

    def prepare(
        self, layer: str, writers: Mapping[str, TableWriter]
    ) -> Generator[TableLoad, None, None]:
        """Write tables concurrently without publishing them, and yield the results in input order."""
        logger.info("run %s writes %s: %s", self.run_id, layer, ", ".join(writers))

        def prepare_table(name: str) -> TableLoad:
            result = TableLoad(layer, name)
            with result.recording():
                result.version = self.warehouse.table(layer, name).find(self.run_id)
                if result.version:
                    result.status = SKIPPED
                else:
                    result.version = writers[name]()
            return result

        return run_concurrently(
            self.spark, [partial(prepare_table, name) for name in writers]
        )

    def prepare_all(
        self, layer: str, writers: Mapping[str, TableWriter]
    ) -> list[TableLoad]:
        """Run ``prepare`` for tables that must all succeed. A failure is logged and raised as ``LoadError``."""
        results = []
        with closing(self.prepare(layer, writers)) as prepared:
            for result in prepared:
                if result.error:
                    self.publish([result])
                results.append(result)
        return results

    def publish(self, prepared: Iterable[TableLoad]) -> list[TableLoad]:
        """Publish tables in order and log the results, stopping at the first failure.

        The failed table and those after it keep their previous versions, and ``LoadError`` is raised.
        """
        results: list[TableLoad] = []
        try:
            for result in prepared:
                results.append(result)
                if not result.error:
                    with result.recording():
                        self._publish(result)
                logger.info(
                    "%s.%s %s in %.1f s",
                    result.layer,
                    result.table_name,
                    result.status,
                    result.seconds,
                )
                if result.error:
                    raise LoadError(results) from result.error
        finally:
            self._log(results)
        return results

    def publish_together(self, layer: str, results: list[TableLoad]) -> list[TableLoad]:
        """Publish the prepared tables atomically. On failure, publish none and raise ``LoadError``."""
        last_result = results[-1]
        with last_result.recording():
            self.warehouse.publish_together(
                layer, {result.table_name: result.version for result in results}
            )
        if last_result.error:
            for result in results:
                result.status, result.error = FAILED, last_result.error
        self._log(results)
        if last_result.error:
            raise LoadError(results) from last_result.error
        return results

    def _note_file(self, name: str) -> str:
        return child(
            self.warehouse.location,
            _RUN_METADATA_FOLDER,
            f"id={quote(self.run_id, safe='')}",
            name,
        )

    def _once(self, name: str, compute_value: Callable[[], str]) -> str:
        value = self.noted(name)
        if value is None:
            value = compute_value()
            create_text_file(self.spark, self._note_file(name), value)
        return value

    def _publish(self, result: TableLoad) -> None:
        # Publish the main table last, because a resumed run treats it as the commit marker for both.
        if companion := self._companions.pop((result.layer, result.table_name), None):
            companion_layer, version = companion
            self.warehouse.publish(companion_layer, result.table_name, version)
        self.warehouse.publish(result.layer, result.table_name, result.version)

    def _log(self, results: list[TableLoad]) -> None:
        entries = [
            {
                **vars(result),
                **result.counts,
                "run_id": self.run_id,
                "error": result.error and str(result.error),
            }
            for result in results
        ]
        # Write to a unique folder, because concurrent appends to the same folder conflict.
        folder = child(self.warehouse.location, _LOG_FOLDER, uuid4().hex)
        create_summary_df(self.spark, entries, _LOG_SCHEMA).coalesce(1).write.parquet(
            folder
        )


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Read the log of all runs: status, row count, rejected count, duration and error per table load."""
    reader = warehouse.spark.read.schema(_LOG_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(child(warehouse.location, _LOG_FOLDER))
