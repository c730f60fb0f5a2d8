"""Build, inspect and query a sales warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.model.star import Star
from tallyhouse.plans import layers
from tallyhouse.plans.analyses import run_analyses
from tallyhouse.plans.run import LoadRun, read_load_log
from tallyhouse.quality.profiles import profile_tables
from tallyhouse.session import build_session, create_summary_df
from tallyhouse.sources.feeds import validate_feeds
from tallyhouse.sources.warehouse import BRONZE, DATA_LAYERS, GOLD, SILVER, Warehouse

Command = Callable[[LoadRun, argparse.Namespace], DataFrame]


def _get_run_log(run: LoadRun) -> DataFrame:
    log = read_load_log(run.warehouse)
    return log.where(log["run_id"] == run.run_id).orderBy("started_at")


def refresh(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """rebuild and audit all layers from the CSV files"""
    layers.refresh(options.source, run.warehouse, options.as_of, run.run_id)
    return _get_run_log(run)


def bronze(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """load the CSV files into the raw layer"""
    layers.load_bronze(run, options.source)
    return _get_run_log(run)


def check(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """list the malformed lines of the CSV files by file and line number, without loading anything"""
    return validate_feeds(run.spark, options.source).orderBy("source_file", "line_no")


def silver(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """cleanse the raw layer"""
    layers.load_silver(run, run.warehouse.layer(BRONZE), options.as_of)
    return _get_run_log(run)


def gold(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """publish the star schema and the reports from the cleansed layer"""
    layers.publish_gold(run, run.warehouse.layer(SILVER), options.as_of)
    return _get_run_log(run)


def analyse(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """save the standard analyses of the published star schema"""
    run_analyses(run, Star.stored(run.warehouse.layer(GOLD), options.as_of))
    return _get_run_log(run)


def audit(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """count the rows of a layer that fail each check, or list those of one check"""
    result = layers.audit_layer(run.warehouse, options.layer, options.as_of)
    return (
        result.offending_rows(*options.offending)
        if options.offending
        else result.counts()
    )


def tables(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """list the tables of the three layers with their sizes"""
    run.warehouse.attach()
    return profile_tables(run.warehouse)


def log(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """show the latest table loads"""
    return read_load_log(run.warehouse).orderBy("started_at", ascending=False)


def unused(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """list the folders of superseded and unfinished loads"""
    folders = [{"folder": folder} for folder in run.warehouse.unused_folders()]
    return create_summary_df(run.spark, folders, "folder STRING")


def sql(run: LoadRun, options: argparse.Namespace) -> DataFrame:
    """run a Spark SQL statement on tables such as gold.fact_sales"""
    run.warehouse.attach()
    return run.spark.sql(options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Command) -> argparse.ArgumentParser:
        sub = commands.add_parser(command.__name__, help=command.__doc__)
        sub.set_defaults(command=command)
        sub.add_argument(
            "--warehouse", required=True, help="folder or URI of the warehouse"
        )
        sub.add_argument(
            "--prefix", default="", help="put before the layers' names in the catalog"
        )
        sub.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="the day from which ages and recency count (default: that of the resumed run, else today)",
        )
        sub.add_argument("--run-id", help="give the id of a stopped run to resume it")
        sub.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        return sub

    for command in (refresh, bronze, check):
        add(command).add_argument(
            "source", help="folder that holds source_crm and source_erp"
        )
    for command in (silver, gold, analyse, tables, log, unused):
        add(command)
    auditing = add(audit)
    auditing.add_argument("layer", choices=DATA_LAYERS)
    auditing.add_argument("--offending", nargs=2, metavar=("TABLE", "CHECK"))
    add(sql).add_argument("statement")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    run = LoadRun(
        Warehouse(build_session(), options.warehouse, options.prefix), options.run_id
    )
    options.as_of = options.as_of or date.fromisoformat(
        run.noted("as_of") or str(date.today())
    )
    options.command(run, options).show(options.show, truncate=False)
