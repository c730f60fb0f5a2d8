"""Repair duplicate and dangling keys in a star schema so that joins neither duplicate nor drop sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import first_match
from tallyhouse.model.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from tallyhouse.operators.skew import look_up
from tallyhouse.plans.run import LoadRun, TableLoad, TableWriter
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import Tables
from tallyhouse.sources.warehouse import GOLD, REJECTS

# Maps each foreign key of the fact table to the column that records why it is invalid.
FAULT_COLUMNS = {DIM_PRODUCTS.key: "product_fault", DIM_CUSTOMERS.key: "customer_fault"}


class _DimensionValidation:
    """A dimension's valid (``sound``) and rejected (``set_apart``) rows, and the fact table's ``faulty_keys``."""

    def __init__(self, dimension_df: DataFrame, key: str, fact_df: DataFrame):
        deduped_df = materialize(dimension_df.distinct())
        key_counts_df = deduped_df.groupBy(key).agg(F.count("*").alias("_holders"))
        is_duplicate = F.col("_holders") > 1
        flagged_df = look_up(
            deduped_df, {key: materialize(key_counts_df.where(is_duplicate))}
        )
        has_valid_key = F.isnotnull(key) & F.isnull("_holders")
        self.sound = flagged_df.where(has_valid_key).select(dimension_df.columns)
        self.set_apart = flagged_df.where(~has_valid_key).select(dimension_df.columns)

        fault = first_match(
            [(F.isnull("_holders"), "dangling"), (is_duplicate, "ambiguous")]
        )
        fact_keys_df = fact_df.select(key).distinct().join(key_counts_df, key, "left")
        self.faulty_keys = materialize(
            fact_keys_df.select(key, fault.alias(FAULT_COLUMNS[key])).dropna()
        )


def repair_star(
    run: LoadRun, fact_df: DataFrame, products_df: DataFrame, customers_df: DataFrame
) -> list[TableLoad]:
    """Publish a repaired copy of a star schema to gold, and write invalid rows to the rejects layer.

    Dimensions are deduplicated, and rows whose key is null or still not unique are rejected. Every order
    line is retained. A foreign key that is 'missing', 'dangling' (no matching dimension row) or 'ambiguous'
    (its dimension rows were rejected) is null in the copy, with the reason in the line's fault column. Lines
    with a dangling or ambiguous key are also written to the rejects layer with their original keys.

    Only the fact table's distinct keys are joined to the dimensions; its rows are joined only to the invalid keys.
    """
    dimensions = {DIM_PRODUCTS.name: products_df, DIM_CUSTOMERS.name: customers_df}
    jobs = [
        partial(_DimensionValidation, df, key, fact_df)
        for df, key in zip(dimensions.values(), FAULT_COLUMNS)
    ]
    validations = dict(zip(dimensions, list(run_concurrently(run.spark, jobs))))

    flagged_df = look_up(
        fact_df,
        {
            key: validation.faulty_keys
            for key, validation in zip(FAULT_COLUMNS, validations.values())
        },
    )
    invalid_df = flagged_df.where(F.isnotnull(F.coalesce(*FAULT_COLUMNS.values())))
    faults = [
        F.when(F.isnull(key), "missing").otherwise(F.col(name)).alias(name)
        for key, name in FAULT_COLUMNS.items()
    ]
    repaired_keys = {
        key: F.when(F.isnull(name), F.col(key)) for key, name in FAULT_COLUMNS.items()
    }

    def build_writers(layer: str, tables: Tables) -> dict[str, TableWriter]:
        return {
            name: partial(run.write, layer, name, df) for name, df in tables.items()
        }

    rejects = {name: validation.set_apart for name, validation in validations.items()}
    rejects[FACT_SALES] = invalid_df.select(*fact_df.columns, *faults)
    gold = {name: validation.sound for name, validation in validations.items()}
    gold[FACT_SALES] = flagged_df.select(*fact_df.columns, *faults).withColumns(
        repaired_keys
    )
    results = run.load(REJECTS, build_writers(REJECTS, rejects))
    return results + run.publish_together(
        GOLD, run.prepare_all(GOLD, build_writers(GOLD, gold))
    )
