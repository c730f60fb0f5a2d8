"""Generic data profiling: column metadata, null counts and value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns so that results can be distinguished after a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's name, position, data type and null count, computed in a single pass."""
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("ordinal_position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
        )
        for position, field in enumerate(rows.schema, start=1)
    ]
    return rows.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def profile_domain(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of values in ``columns`` with its ``row_count``."""
    return rows.groupBy(*columns).agg(F.count("*").alias("row_count"))


def profile_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each value per column in a single pass. ``columns`` must share a type."""
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "column_value")
    return profile_domain(unpivoted_df, unpivoted_df.columns)
