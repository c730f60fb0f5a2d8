from __future__ import annotations

import os
import time
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.sources import stored
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.stored import KeyedTable, VersionedTable
from tallyhouse.sources.warehouse import GOLD, Warehouse
from tests.support import count_rows_by_value, create_df, collect_rows


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    failing_column = F.when(F.col("id") < 50, F.col("id")).otherwise(
        F.raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(100).select(failing_column.alias("id")))
    assert count_rows_by_value(table.read()) == count_rows_by_value(spark.range(3))


def test_reads_are_snapshot_isolated(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    [unused_folder] = table.unused_folders()
    assert all(
        unused_folder.split("/")[-1] in file for file in snapshot_df.inputFiles()
    )


def test_warehouse_accepts_relative_path(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path), "relative_")
    warehouse.publish(
        GOLD, "numbers", warehouse.table(GOLD, "numbers").write(spark.range(4), "any")
    )
    assert spark.table("relative_gold.numbers").count() == 4


def test_failed_job_cancels_concurrent_jobs(spark):
    def fail():
        time.sleep(1)
        raise OSError("stopped by the test")

    long_running_df = spark.range(10**15).agg(F.max(F.hash("id")))
    with pytest.raises(OSError, match="stopped by the test"):
        list(run_concurrently(spark, [fail, long_running_df.first]))
    assert spark.range(3).count() == 3


def test_latest_commit_is_found_for_any_commit_count(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    version = table.write(spark.range(1), "only")
    for count in range(1, 20):
        table.commit(*[version] * count)
        assert VersionedTable(spark, tmp_path).versions() == [version] * count


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for label in ("monday", "tuesday", "monday"):
        table.append(spark.range(2), label)
    assert count_rows_by_value(table.read()) == {(0,): 2, (1,): 2}


def test_upserts_are_applied_in_order_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PENDING_UPSERTS", 2)
    table = KeyedTable(spark, tmp_path, ["key"])
    expected = {}
    for batch_id, keys in enumerate(
        [(1, 2, None), (2, 3), (3, None), (), (4, 2), (2,)]
    ):
        changes = dict.fromkeys(keys, None if batch_id == 2 else batch_id)
        table.upsert(
            create_df(spark, changes.items(), "key INT, value INT"), f"turn {batch_id}"
        )
        expected |= changes
        assert count_rows_by_value(table.read()) == count_rows_by_value(
            expected.items()
        )
        assert len(table.versions()) <= 3


def test_small_upserts_keep_large_base_version_and_bound_folder_count(spark, tmp_path):
    previous_writer = KeyedTable(spark, tmp_path, ["id"])
    uncommitted_folder = previous_writer.write(spark.range(1), "never committed").folder
    previous_writer.upsert(spark.range(10_000).withColumn("turn", F.lit(-1)), "base")
    table = KeyedTable(spark, tmp_path, ["id"], retained_states=2)
    [base_version] = table.versions()
    for batch_id in range(30):
        snapshot_df = table.read()
        table.upsert(
            spark.range(batch_id, batch_id + 5, 1, 1).withColumn(
                "turn", F.lit(batch_id)
            ),
            f"turn {batch_id}",
        )
        assert table.versions()[0] == base_version
        assert all(
            os.path.exists(urlparse(file).path) for file in snapshot_df.inputFiles()
        )
        assert len(list(tmp_path.glob("version=*"))) <= stored.MAX_PENDING_UPSERTS + 3
    assert uncommitted_folder in table.unused_folders()
    assert count_rows_by_value(table.read()) == count_rows_by_value(
        (n, min(n, 29) if n < 34 else -1) for n in range(10_000)
    )


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_catalog_reflects_data_and_schema_changes(spark, new_warehouse):
    warehouse = new_warehouse()
    for df in (
        spark.range(1),
        spark.range(2),
        spark.range(2).withColumn("more", F.lit("x")),
    ):
        warehouse.publish(
            GOLD, "numbers", warehouse.table(GOLD, "numbers").write(df, "any")
        )
        assert count_rows_by_value(
            spark.table(f"{warehouse.prefix}gold.numbers")
        ) == count_rows_by_value(df)

    spark.sql(f"CREATE VIEW {warehouse.prefix}gold.own AS SELECT 1 AS one")
    relation_types = {
        relation.name: relation.kind for relation in warehouse.relations()
    }
    assert relation_types == {"numbers": "table", "own": "view"}


def test_publish_does_not_overwrite_managed_table(spark, new_warehouse):
    warehouse = new_warehouse()
    table_name = f"{warehouse.prefix}gold.numbers"
    spark.sql(f"CREATE NAMESPACE {warehouse.prefix}gold")
    spark.range(1).write.saveAsTable(table_name)
    version = warehouse.table(GOLD, "numbers").write(spark.range(5), "any")
    with pytest.raises(ValueError, match="exists"):
        warehouse.publish(GOLD, "numbers", version)
    assert collect_rows(spark.table(table_name)) == [(0,)]
