"""A warehouse of versioned tables, layered under one location and registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import qualify_path, child, list_folder_names
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.snapshot import LazyTables, Tables
from tallyhouse.sources.stored import CommitLog, VersionedTable, Version

BRONZE, SILVER, GOLD = DATA_LAYERS = ("bronze", "silver", "gold")
REJECTS, AUDITS, ANALYSES = SIDE_LAYERS = ("rejects", "audits", "analyses")


class Relation(NamedTuple):
    layer: str
    name: str
    kind: str
    rows: DataFrame


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Warehouse:
    """Stores tables at ``<location>/<layer>/<name>`` and exposes them as ``<prefix><layer>.<name>``.

    Each layer has one commit log, whose latest record maps every table to its folder. That record is
    the source of truth; the catalog only points to the folders. Call ``attach`` to register the tables
    in a session whose catalog doesn't have them yet. Each layer supports one writer at a time.
    """

    spark: SparkSession
    location: str
    prefix: str = ""

    @staticmethod
    def temporary(spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch storage. Its files and views don't outlive the application."""
        return _TempViewWarehouse(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid4().hex[:12]}_",
        )

    def sql_name(self, layer: str, name: str) -> str:
        return f"{self._namespace(layer)}.{_quote_identifier(name)}"

    def table(self, layer: str, name: str) -> VersionedTable:
        return _LayerTable(self, layer, name)

    def contents(self, layer: str) -> dict[str, Version]:
        """Return the published version of each table in a layer."""
        return {
            name: Version.from_json(item)
            for name, item in (self._commits(layer).latest() or {}).items()
        }

    def layer(self, layer: str) -> Tables:
        """Return a layer's tables by name, all pinned to the current commit."""
        contents = self.contents(layer)
        return LazyTables(
            sorted(contents), lambda name: contents[name].read(self.spark)
        )

    def publish(self, layer: str, name: str, version: Version) -> None:
        """Publish ``version`` as a table's contents, creating the table if it doesn't exist."""
        self.publish_together(layer, {name: version})

    def publish_together(self, layer: str, versions: Mapping[str, Version]) -> None:
        """Publish several tables in one commit. On failure, roll back to the last committed state."""
        old_contents = self.contents(layer)
        new_contents = {**old_contents, **versions}
        try:
            self._point(layer, versions, new_contents)
            if new_contents != old_contents:
                self._commits(layer).add(
                    {name: version.to_json() for name, version in new_contents.items()}
                )
        except BaseException:
            self._point(layer, versions, self.contents(layer))
            raise

    def attach(self) -> None:
        """Register the current version of every table in the session's catalog."""
        for layer in DATA_LAYERS + SIDE_LAYERS:
            for name, version in self.contents(layer).items():
                self._register(layer, name, version)

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders. They are safe to delete only if no load is running or will be resumed."""
        return [
            folder
            for layer in DATA_LAYERS + SIDE_LAYERS
            for name in list_folder_names(self.spark, child(self.location, layer))
            for folder in self.table(layer, name).unused_folders()
        ]

    def relations(self, layers: Sequence[str] = DATA_LAYERS) -> list[Relation]:
        """Return every catalog table and view in the given layers, including externally created ones."""
        return [
            Relation(layer, name, kind, self.spark.table(self.sql_name(layer, name)))
            for layer in layers
            for name, kind in self._listed(layer).items()
        ]

    def _commits(self, layer: str) -> CommitLog:
        return CommitLog(self.spark, child(self.location, layer))

    def _namespace(self, layer: str) -> str:
        return _quote_identifier(self.prefix + layer)

    def _point(
        self, layer: str, names: Collection[str], contents: Mapping[str, Version]
    ) -> None:
        """Sync the catalog entries for ``names`` with ``contents``.

        The catalog updates one table at a time, so all tables but the first are unregistered up front.
        That way, even a process killed midway never leaves a mix of old and new versions visible.
        """
        for index, name in enumerate(names):
            if index or name not in contents:
                self._withdraw(layer, name)
        for name in names:
            if name in contents:
                self._register(layer, name, contents[name])

    def _listed(self, layer: str) -> dict[str, str]:
        catalog = self.spark.catalog
        namespace = self._namespace(layer)
        entries = (
            catalog.listTables(namespace) if catalog.databaseExists(namespace) else []
        )
        return {
            entry.name: "view" if entry.tableType == "VIEW" else "table"
            for entry in entries
            if not entry.isTemporary
        }

    def _withdraw(self, layer: str, name: str) -> None:
        catalog = self.spark.catalog
        table = self.sql_name(layer, name)
        # Dropping an external table removes its catalog entry but keeps its data files.
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {table}")

    def _register(self, layer: str, name: str, version: Version) -> None:
        spark = self.spark
        namespace = self._namespace(layer)
        table = self.sql_name(layer, name)
        if not spark.catalog.databaseExists(namespace):
            sql_params = {"home": qualify_path(spark, child(self.location, layer))}
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :home", sql_params
            )
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and doesn't belong to a warehouse")
            existing_columns = [
                (column.name, column.dataType)
                for column in spark.catalog.listColumns(table)
            ]
            if existing_columns == [
                (column.name, column.dataType.simpleString())
                for column in version.schema
            ]:
                spark.sql(
                    f"ALTER TABLE {table} SET LOCATION :folder",
                    {"folder": version.folder},
                )
                return
            self._withdraw(layer, name)
        spark.catalog.createTable(table, version.folder, "parquet", version.schema)


class _TempViewWarehouse(Warehouse):
    """A warehouse that registers its tables as temporary views named ``<prefix><layer>_<name>``."""

    def sql_name(self, layer: str, name: str) -> str:
        return _quote_identifier(f"{self.prefix}{layer}_{name}")

    def _listed(self, layer: str) -> dict[str, str]:
        return dict.fromkeys(self.contents(layer), "table")

    def _withdraw(self, layer: str, name: str) -> None:
        self.spark.catalog.dropTempView(f"{self.prefix}{layer}_{name}")

    def _register(self, layer: str, name: str, version: Version) -> None:
        version.read(self.spark).createOrReplaceTempView(self.sql_name(layer, name))


class _LayerTable(VersionedTable):
    """A table that is versioned through its layer's commit log."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str):
        super().__init__(warehouse.spark, child(warehouse.location, layer, name))
        self._warehouse = warehouse
        self._layer = layer
        self._name = name

    def versions(self) -> list[Version]:
        version = self._warehouse.contents(self._layer).get(self._name)
        return [version] if version else []

    def commit(self, *versions: Version) -> None:
        self._warehouse.publish(self._layer, self._name, *versions)
