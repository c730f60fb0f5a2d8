"""Test the load pipelines: the data they write and how they recover when rerun after a failure."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.model.star import read_silver
from tallyhouse.plans import layers, queries
from tallyhouse.plans.analyses import run_analyses
from tallyhouse.plans.incremental import KeyedSalesTable, IncrementalSalesTable
from tallyhouse.plans.run import LoadError, LoadRun, read_load_log
from tallyhouse.sources.feeds import FEED_FILES
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    FEED_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tallyhouse.sources.stored import CommitLog, KeyedTable, VersionedTable
from tallyhouse.sources.warehouse import (
    BRONZE,
    GOLD,
    REJECTS,
    Warehouse,
)
from tests.odd_rows import as_csv_line, generate_edge_case_tables
from tests.plain_feeds import parse_archive
from tests.support import (
    count_rows_by_value,
    run_reference_sql,
    create_df,
    collect_rows,
    write_snapshot,
)

AS_OF = date(2024, 1, 1)
GOLD_TABLES = (
    "dim_customers",
    "dim_products",
    "fact_sales",
    "report_customers",
    "report_products",
)


class SimulatedJobFailure(Exception):
    """Raised by tests to simulate an arbitrary job failure."""


def stop(*_, **__):
    raise SimulatedJobFailure("stopped by the test")


def generate_csv_safe_tables(seed: int = 0):
    """Generate edge-case tables with empty strings replaced by nulls, since CSV cannot distinguish them."""
    return {
        name: [tuple(None if value == "" else value for value in row) for row in rows]
        for name, rows in generate_edge_case_tables(seed).items()
        if name in FEED_SCHEMAS
    }


def write_csv_exports(output_dir: Path, tables, feeds=FEED_SCHEMAS) -> str:
    """Write tables as CSV files in the source systems' export layout."""
    for feed in feeds:
        csv_path = output_dir / FEED_FILES[feed].replace("*", "")
        csv_path.parent.mkdir(parents=True, exist_ok=True)
        csv_path.write_bytes(
            "\n".join(["header", *map(as_csv_line, tables[feed])]).encode()
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def parsed_snapshot(odd_snapshot, tmp_path_factory):
    """Write the archive's valid records as a snapshot of typed tables, without using Spark."""
    valid_tables, _ = parse_archive(odd_snapshot)
    return write_snapshot(tmp_path_factory.mktemp("parsed"), **valid_tables)


@pytest.fixture(scope="module")
def refreshed(spark, new_warehouse, odd_snapshot, parsed_snapshot):
    warehouse = new_warehouse()
    report_df = queries.refresh_warehouse(spark, odd_snapshot, warehouse)
    assert count_rows_by_value(report_df) == count_rows_by_value(
        run_reference_sql("report_customers", parsed_snapshot)
    )
    return warehouse


def test_load_fails_fast_and_resumes_from_failed_table(spark, new_warehouse, tmp_path):
    warehouse = new_warehouse()
    old_tables = generate_csv_safe_tables(1)
    new_tables = generate_csv_safe_tables(2)
    layers.load_bronze(
        LoadRun(warehouse, "old"), write_csv_exports(tmp_path / "old", old_tables)
    )

    source = write_csv_exports(
        tmp_path / "new", new_tables, set(FEED_SCHEMAS) - {SALES}
    )
    with pytest.raises(LoadError, match=f"bronze.{SALES}") as exc_info:
        layers.load_bronze(LoadRun(warehouse, "new"), source)
    expected_statuses = [(CUSTOMERS, "loaded"), (PRODUCTS, "loaded"), (SALES, "failed")]
    assert [
        (load.table_name, load.status) for load in exc_info.value.loads
    ] == expected_statuses
    for feed, expected_tables in (
        (CUSTOMERS, new_tables),
        (SALES, old_tables),
        (LOCATIONS, old_tables),
    ):
        assert count_rows_by_value(
            spark.table(f"{warehouse.prefix}bronze.{feed}")
        ) == count_rows_by_value(expected_tables[feed])
    log_df = read_load_log(warehouse).where("run_id = 'new' AND seconds > 0")
    assert count_rows_by_value(
        log_df.select("table_name", "status")
    ) == count_rows_by_value(expected_statuses)
    assert "sales_details" in log_df.where("status = 'failed'").first().error

    write_csv_exports(tmp_path / "new", new_tables, [SALES])
    loads = layers.load_bronze(LoadRun(warehouse, "new"), source)
    assert [load.status for load in loads] == ["skipped"] * 2 + ["loaded"] * 4
    for load in loads:
        assert count_rows_by_value(
            warehouse.layer(BRONZE)[load.table_name]
        ) == count_rows_by_value(new_tables[load.table_name])
        assert load.counts["row_count"] == len(new_tables[load.table_name])


def test_publish_failure_at_any_step_keeps_surrogate_keys_consistent(
    spark, new_warehouse, tmp_path, monkeypatch
):
    def build_silver(*customer_ids):
        tables = {
            CUSTOMERS: [(n, *[None] * 6) for n in customer_ids],
            SALES: [("O", "P", 5, 20230101, 0, 0, 9, 1, 9)],
        }
        return read_silver(
            spark, write_snapshot(tmp_path / str(len(customer_ids)), **tables)
        )

    def assert_customer_key(expected_key):
        catalog_tables = {
            name: spark.table(warehouse.sql_name(GOLD, name)) for name in GOLD_TABLES
        }
        for tables in (warehouse.layer(GOLD), catalog_tables):
            sales_df = tables["fact_sales"].join(
                tables["dim_customers"], "customer_key"
            )
            assert collect_rows(sales_df.select("customer_key", "customer_id")) == [
                (expected_key, 5)
            ]
        assert all(
            df.inputFiles() == warehouse.layer(GOLD)[name].inputFiles()
            for name, df in catalog_tables.items()
        )

    def make_failing_register_patch(table_name):
        def register(self, layer, name, version):
            (
                stop
                if (name, version.label) == (table_name, "new")
                else original_register
            )(self, layer, name, version)

        return Warehouse, "_register", register

    warehouse = new_warehouse()
    original_register = Warehouse._register
    rekeyed_silver = build_silver(1, 5)
    layers.publish_gold(LoadRun(warehouse, "old"), build_silver(5), AS_OF)
    for failure_patch in [
        *map(make_failing_register_patch, GOLD_TABLES),
        (CommitLog, "add", stop),
    ]:
        with monkeypatch.context() as patch, pytest.raises(LoadError):
            patch.setattr(*failure_patch)
            layers.publish_gold(LoadRun(warehouse, "new"), rekeyed_silver, AS_OF)
        assert_customer_key(1)

    monkeypatch.setattr(VersionedTable, "write", stop)
    layers.publish_gold(LoadRun(warehouse, "new"), rekeyed_silver, AS_OF)
    assert_customer_key(2)


def test_resume_requires_same_as_of_date_and_source(
    new_warehouse, tmp_path, monkeypatch
):
    warehouse = new_warehouse()
    source = str(tmp_path / "not delivered yet")
    with pytest.raises(LoadError):
        layers.refresh(source, warehouse, AS_OF, "night/1")
    with pytest.raises(ValueError, match="as_of 2024-01-01"):
        layers.refresh(source, warehouse, date(2024, 1, 2), "night/1")
    with pytest.raises(ValueError, match="source"):
        layers.refresh(str(tmp_path), warehouse, AS_OF, "night/1")

    as_of_dates = []
    monkeypatch.setattr(
        layers,
        "refresh",
        lambda source, warehouse, as_of, run_id: as_of_dates.append(as_of),
    )
    cli.main(
        ["refresh", source, "--warehouse", warehouse.location, "--run-id", "night/1"]
    )
    assert as_of_dates == [AS_OF]


def test_repair_preserves_all_fact_rows_and_stores_rejects(
    spark, new_warehouse, tmp_path
):
    customers = [(1, "Ann"), (1, "Ann"), (2, "Bo"), (2, "Bo"), (2, "Bo "), (None, "Cy")]
    foreign_keys = [(7, 1), (7, 1), (7, 2), (8, 3), (None, 1)]
    snapshot_dir = write_snapshot(
        tmp_path,
        stored_dim_customers=[
            (key, None, None, name, *[None] * 6) for key, name in customers
        ],
        stored_dim_products=[(7, *[None] * 10)],
        stored_fact_sales=[("O", *pair, *[None] * 6) for pair in foreign_keys],
    )
    warehouse = new_warehouse()
    fact_cols = ("product_key", "customer_key", "product_fault", "customer_fault")
    assert count_rows_by_value(
        queries.repair_stored_star(spark, snapshot_dir, warehouse).select(*fact_cols)
    ) == {
        (7, 1, None, None): 2,
        (7, None, None, "ambiguous"): 1,
        (None, None, "dangling", "dangling"): 1,
        (None, 1, "missing", None): 1,
    }
    gold = warehouse.layer(GOLD)
    rejects = warehouse.layer(REJECTS)
    customer_cols = ("customer_key", "first_name")
    assert collect_rows(gold["dim_customers"].select(*customer_cols)) == [(1, "Ann")]
    assert count_rows_by_value(
        rejects["dim_customers"].select(*customer_cols)
    ) == count_rows_by_value(customers[3:])
    assert count_rows_by_value(
        rejects["fact_sales"].select(*fact_cols[:2])
    ) == count_rows_by_value([(7, 2), (8, 3)])


def test_failed_backfill_resumes_without_raw_sales(spark, tmp_path, monkeypatch):
    def make_snapshot(customer_ids):
        return write_snapshot(
            tmp_path / f"with {len(customer_ids)}",
            crm_cust_info=[(5, *[None] * 6)],
            crm_cust_info_next=[(3, *[None] * 6)],
            crm_sales_details=[
                ("O", "P", customer_id, 0, 0, 0, 9, 1, 9)
                for customer_id in customer_ids
            ],
        )

    location = tmp_path / "stored"
    columns = ("sls_cust_id", "customer_key", "backfilled")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(KeyedSalesTable, "backfill", stop)
        queries.backfill_late_customers(
            spark, make_snapshot([5, 3, 3, 9, None]), str(location)
        )
    resolved_version, _ = VersionedTable(spark, location / "sales").versions()
    for _ in range(2):
        sales_df = queries.backfill_late_customers(
            spark, make_snapshot([]), str(location)
        ).select(*columns)
        assert count_rows_by_value(sales_df) == {
            (5, 1, False): 1,
            (3, 2, True): 2,
            (9, None, False): 1,
            (None, None, False): 1,
        }
    assert VersionedTable(spark, location / "sales").versions()[0] == resolved_version


def test_failed_merge_leaves_table_unchanged_and_rerun_is_idempotent(
    spark, odd_snapshot, tmp_path, monkeypatch
):
    original_commit = VersionedTable.commit

    def fail_after_first_commit(table, *versions):
        (stop if table.versions() else original_commit)(table, *versions)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(VersionedTable, "commit", fail_after_first_commit)
        queries.merge_customer_snapshot(spark, odd_snapshot, str(tmp_path))
    initial_df = VersionedTable(spark, tmp_path).read().drop("is_active")
    assert count_rows_by_value(initial_df) == count_rows_by_value(
        run_reference_sql("assign_surrogate_key", odd_snapshot)
    )

    for _ in range(2):
        merged_df = queries.merge_customer_snapshot(spark, odd_snapshot, str(tmp_path))
        assert count_rows_by_value(merged_df) == count_rows_by_value(
            run_reference_sql("merge_customer_snapshot", odd_snapshot)
        )


def test_incremental_batch_is_idempotent_and_updates_only_affected_months(
    spark, tmp_path, monkeypatch
):
    def make_batch(*orders):
        return create_df(
            spark,
            [
                (order, "P", 1, order_date, 0, 0, 10, 1, 10)
                for order, order_date in orders
            ],
            SALES,
        )

    first_batch_df = make_batch(("A", 20230105), ("B", 20230205))
    late_batch_df = make_batch(("A", 20230106), ("C", 20230107), ("D", 0))
    sales_table = IncrementalSalesTable(spark, str(tmp_path))
    sales_table.apply("first", first_batch_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(KeyedTable, "upsert", stop)
        sales_table.apply("late", late_batch_df)

    sales_table = IncrementalSalesTable(spark, str(tmp_path))
    sales_table.apply("late", late_batch_df)
    assert sales_table.summary.find("late").counts["row_count"] == 2
    sales_table.apply("first", first_batch_df)
    assert collect_rows(sales_table.summary.read().orderBy("order_month")) == [
        (None, 1, 10, 1, 1, 1),
        (date(2023, 1, 1), 3, 30, 3, 2, 1),
        (date(2023, 2, 1), 1, 10, 1, 1, 1),
    ]


def test_cli_loads_and_queries_warehouse(spark, tmp_path, capsys):
    tables = generate_csv_safe_tables()
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "it's a warehouse"),
        "--prefix",
        "shell_",
    ]
    cli.main(
        ["bronze", write_csv_exports(tmp_path / "source", tables), *warehouse_args]
    )
    assert capsys.readouterr().out.count("|loaded") == 6
    cli.main(
        ["sql", f"SELECT count(*) AS n FROM shell_bronze.{SALES}", *warehouse_args]
    )
    assert f"|{len(tables[SALES])}|" in capsys.readouterr().out
    cli.main(
        [
            "audit",
            "bronze",
            "--offending",
            "erp_px_cat_g1v2",
            "check_whitespace",
            *warehouse_args,
        ]
    )
    assert "| Parts" in capsys.readouterr().out


def test_cli_validates_exports_without_loading(spark, tmp_path, capsys):
    source = write_csv_exports(tmp_path / "source", generate_csv_safe_tables())
    # Corrupted on purpose for this test.
    (tmp_path / "source/source_erp/LOC_A101_late.csv").write_text(
        "cid,cntry\nK1,DE\n\nstray remark\n"
    )
    cli.main(["check", source, "--warehouse", str(tmp_path / "warehouse")])
    (line,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "LOC_A101_late.csv" in line
    ]
    cells = [cell.strip() for cell in line.strip("|").split("|")]
    assert cells[:1] + cells[2:] == [
        "4",
        "field_count",
        "NULL",
        "stray remark",
        "erp_loc_a101",
    ]
    assert not (tmp_path / "warehouse").exists()
