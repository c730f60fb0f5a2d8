"""Helpers shared by the tests."""

from __future__ import annotations

import inspect
from collections import Counter
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.definitions import sql_definition
from tallyhouse.sources.schemas import SNAPSHOT_SCHEMAS

QUERY_MODULES = (
    "plans.queries",
    "learning.queries",
    "streaming.queries",
    "analytics.queries",
    "quality.queries",
    "model.queries",
    "model.steps",
    "sources.queries",
)

# Settings that make Spark pack multiple input files into a single partition.
SINGLE_PARTITION_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.maxPartitionNum": "1",
}


def get_all_queries() -> dict[str, Callable]:
    """Return all public query functions by name. Each takes a SparkSession and a snapshot directory."""
    modules = [import_module(f"tallyhouse.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def to_arrow_table(rows, schema) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or the name of a raw table."""
    struct_type = (
        SNAPSHOT_SCHEMAS.get(schema) or spark.createDataFrame([], schema).schema
    )
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def write_rows(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, SNAPSHOT_SCHEMAS[table_name]), path)


def write_snapshot(folder: Path, **tables) -> str:
    """Write a snapshot with the given rows and return its path. Omitted tables are written empty."""
    for name in SNAPSHOT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def count_rows_by_value(result) -> Counter:
    """Return the rows as a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(
        collect_rows(result) if isinstance(result, DataFrame | pa.Table) else result
    )


def run_reference_sql(
    query_name: str, folder: str, select_sql: str = "SELECT * FROM result"
) -> pa.Table:
    """Run a query's SQL definition on a snapshot in DuckDB and apply ``select_sql`` to the result."""
    with duckdb.connect() as conn:
        for table_name in SNAPSHOT_SCHEMAS:
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        return conn.sql(
            f"WITH result AS ({sql_definition(query_name)}) {select_sql}"
        ).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
