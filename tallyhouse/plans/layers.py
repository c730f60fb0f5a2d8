"""Full loads of the bronze, silver and gold layers, and the refresh that orchestrates them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.reports import report_customers, report_products
from tallyhouse.functions.text import NOT_AVAILABLE
from tallyhouse.model.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, fact_sales
from tallyhouse.model.silver import build_silver_tables, stamp_load_time
from tallyhouse.model.star import Star
from tallyhouse.plans.run import LoadRun, TableLoad
from tallyhouse.quality.audits import Audit, audit_bronze, audit_gold, audit_silver
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import (
    ACCEPTED,
    REJECT_COLUMNS,
    REJECTED,
    resolve_feed_path,
    parse_feed,
)
from tallyhouse.sources.files import qualify_path
from tallyhouse.sources.line_archive import resolve_original_file_name
from tallyhouse.sources.schemas import FEED_SCHEMAS, SALES
from tallyhouse.sources.snapshot import Tables, table_path
from tallyhouse.sources.stored import Version
from tallyhouse.sources.warehouse import (
    AUDITS,
    BRONZE,
    GOLD,
    REJECTS,
    SILVER,
    Warehouse,
)

REPORTS = {"report_customers": report_customers, "report_products": report_products}

# The column summed to produce each gold table's control total.
_SALES_COLUMNS = {FACT_SALES: "sales_amount", **dict.fromkeys(REPORTS, "total_sales")}


def _count_matching_cells(conditions: list[Column]) -> Column:
    return sum(F.count_if(condition) for condition in conditions)


def load_bronze(
    run: LoadRun, source_folder: str, origin: str | None = None
) -> list[TableLoad]:
    """Overwrite the six bronze tables with the CSV files in ``source_folder``, typed but not cleansed.

    Malformed lines are written to the table of the same name in the ``rejects`` layer, in the same pass
    over the files. Records ``row_count``, ``rejected_count`` and ``null_count``.

    A run can only be resumed with the same source. ``origin`` identifies it if the folder is a temporary copy.
    """
    spark = run.spark
    run.pin("source", qualify_path(spark, origin or source_folder))

    def write_feed(feed: str) -> Version:
        schema = FEED_SCHEMAS[feed]
        parsed_df = parse_feed(
            spark, resolve_feed_path(spark, source_folder, feed), schema
        )
        is_accepted = F.col("status") == ACCEPTED
        parsed_df = parsed_df.withColumn(
            "source_file",
            F.when(~is_accepted, resolve_original_file_name("source_file")),
        )
        metrics = {
            "row_count": F.count_if(is_accepted),
            "rejected_count": F.count_if(~is_accepted),
            "null_count": _count_matching_cells(
                [is_accepted & F.isnull(name) for name in schema.names]
            ),
        }
        version = run.write(
            BRONZE, feed, parsed_df, measures=metrics, partition_by=["status"]
        )
        rejects = version.partition(
            spark, f"status={REJECTED}", parsed_df.select(*REJECT_COLUMNS).schema
        )
        run.publish_with(BRONZE, feed, REJECTS, rejects)
        return replace(
            version.partition(spark, f"status={ACCEPTED}", schema),
            counts=version.counts,
        )

    return run.load(BRONZE, {feed: partial(write_feed, feed) for feed in FEED_SCHEMAS})


def register_bronze_snapshot(run: LoadRun, snapshot_folder: str) -> list[TableLoad]:
    """Register a snapshot's six raw tables as the bronze layer in place, without copying data."""
    folder = qualify_path(run.spark, snapshot_folder)
    writers = {
        name: partial(Version, table_path(folder, name), schema, run.run_id)
        for name, schema in FEED_SCHEMAS.items()
    }
    return run.load(BRONZE, writers)


def load_silver(run: LoadRun, bronze: Tables, as_of: date) -> list[TableLoad]:
    """Overwrite the six silver tables with the cleansed ``bronze`` tables, adding a UTC load timestamp.

    Records ``bronze_rows``, ``row_count``, ``null_count`` and ``na_count``.
    """
    run.pin("as_of", as_of)
    silver = build_silver_tables(bronze, as_of)
    loaded_at = datetime.now(UTC).replace(tzinfo=None)

    def write_table(name: str) -> Version:
        df = stamp_load_time(silver[name], loaded_at)
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        metrics = {
            "null_count": _count_matching_cells(
                [F.isnull(column) for column in df.columns]
            ),
            "na_count": _count_matching_cells(
                [F.col(column) == NOT_AVAILABLE for column in string_columns]
            ),
        }
        version = run.write(SILVER, name, df, measures=metrics)
        return replace(
            version, counts={"bronze_rows": bronze[name].count(), **version.counts}
        )

    return run.load(SILVER, {name: partial(write_table, name) for name in silver})


def publish_gold(run: LoadRun, silver: Tables, as_of: date) -> list[TableLoad]:
    """Overwrite both dimensions, the fact table and both reports. Records ``row_count`` and ``total_sales``.

    Each load regenerates the surrogate keys, so all five tables are published in one atomic commit. A failure
    before the commit leaves the previous versions in place. A resumed run writes only the remaining tables.
    """
    run.pin("as_of", as_of)
    results: list[TableLoad] = []
    gold: dict[str, DataFrame] = {}

    def stage_table(name: str, build: Callable[[], DataFrame]) -> Version:
        control_totals = (
            {"total_sales": F.sum(_SALES_COLUMNS[name])}
            if name in _SALES_COLUMNS
            else {}
        )
        return run.stage(
            GOLD, name, lambda: run.write(GOLD, name, build(), measures=control_totals)
        )

    def prepare_tables(builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        writers = {
            name: partial(stage_table, name, build) for name, build in builders.items()
        }
        for result in run.prepare_all(GOLD, writers):
            results.append(result)
            gold[result.table_name] = result.version.read(run.spark)

    derived_star = Star.derived(silver, as_of)
    prepare_tables(
        {
            DIM_CUSTOMERS.name: derived_star.customers.rows,
            DIM_PRODUCTS.name: derived_star.products.rows,
        }
    )
    dimensions = gold[DIM_PRODUCTS.name], gold[DIM_CUSTOMERS.name]
    prepare_tables({FACT_SALES: partial(fact_sales, silver[SALES], *dimensions)})
    prepare_tables(
        {
            name: partial(report, Star.stored(gold, as_of))
            for name, report in REPORTS.items()
        }
    )
    return run.publish_together(GOLD, results)


def audit_layer(warehouse: Warehouse, layer: str, as_of: date) -> Audit:
    """Return the data quality audit for a loaded layer: 'bronze', 'silver' or 'gold'."""
    tables = warehouse.layer(layer)
    if layer == GOLD:
        return audit_gold(Star.stored(tables, as_of))
    return {BRONZE: audit_bronze, SILVER: audit_silver}[layer](tables, as_of)


def store_audit(run: LoadRun, layer: str, as_of: date) -> list[TableLoad]:
    """Audit a loaded layer and save the counts as ``audits.<layer>``."""

    def write_audit() -> Version:
        return run.write(
            AUDITS, layer, audit_layer(run.warehouse, layer, as_of).counts()
        )

    return run.load(AUDITS, {layer: write_audit})


def refresh(
    source_folder: str,
    warehouse: Warehouse,
    as_of: date,
    run_id: str | None = None,
    origin: str | None = None,
) -> list[TableLoad]:
    """Rebuild the warehouse from the CSV files in ``source_folder``, and audit each layer.

    The first table that fails aborts the run with a ``LoadError``; audit findings do not. Rerunning
    with the same ``run_id`` resumes from the point of failure; otherwise the refresh starts over.
    Resuming with a different source or ``as_of`` is rejected.
    """
    run = LoadRun(warehouse, run_id)
    run.pin("as_of", as_of)
    results = load_bronze(run, source_folder, origin)
    for layer, load_next_layer in ((BRONZE, load_silver), (SILVER, publish_gold)):
        # An audit only reads its layer, so it can run concurrently with the next layer's load.
        steps = [
            partial(store_audit, run, layer, as_of),
            partial(load_next_layer, run, warehouse.layer(layer), as_of),
        ]
        for step_results in run_concurrently(run.spark, steps):
            results += step_results
    return results + store_audit(run, GOLD, as_of)
