"""A common query interface to the star schema, whether stored or derived from silver on demand.

An analysis requests the columns it needs and runs unchanged on both. With a stored schema, a dimension
is joined only for its attributes. With a derived schema, surrogate keys are assigned only when
requested, and order lines are pre-aggregated before the dimension join wherever possible.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.model import gold
from tallyhouse.model.gold import DIM_CUSTOMERS, DIM_PRODUCTS, DimensionSpec
from tallyhouse.model.silver import build_silver_tables
from tallyhouse.operators.ordering import explode_sequence
from tallyhouse.operators.skew import HotKeys, look_up
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    STORED_CUSTOMERS,
    STORED_PRODUCTS,
    STORED_SALES,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import DEFAULT_AS_OF, Tables, read_bronze, read_table

_FOUND_COLUMN = "_found"


class StoredDimension:
    """A prebuilt dimension whose surrogate keys are already present on the order lines."""

    def __init__(self, spec: DimensionSpec, df: DataFrame):
        self.spec = spec
        self.link = self.marker = spec.key
        self._table = df

    def rows(self, *columns: str) -> DataFrame:
        """Select the given dimension columns, defaulting to all of them."""
        return self._table.select(*(columns or self.spec.columns))

    def lookup(self, columns: Sequence[str]) -> DataFrame | None:
        """Return the lookup table that adds ``columns`` to order lines, or None if no join is needed."""
        attributes = [name for name in columns if name != self.link]
        return self.rows(self.link, *attributes) if attributes else None

    def irregular_links(self, lines_df: DataFrame) -> None:
        """Return None, since a stored order line with a non-null key has matched exactly one row."""


class DerivedDimension:
    """A lazily computed dimension that order lines join to by business key."""

    def __init__(
        self,
        spec: DimensionSpec,
        build_attributes: Callable[[], DataFrame],
        dense_keys: bool,
    ):
        self.spec = spec
        self.link, self.marker = spec.link, _FOUND_COLUMN
        self._attributes = cache(build_attributes)
        self._dense_keys = dense_keys
        self._keyed: DataFrame | None = None

    def rows(self, *columns: str) -> DataFrame:
        """Select the given dimension columns, defaulting to all of them."""
        columns = columns or self.spec.columns
        return self.spec.linked(self._holding(columns), "*").select(*columns)

    def lookup(self, columns: Sequence[str]) -> DataFrame:
        """Return the lookup table to join to order lines to produce fact rows with ``columns``.

        It is materialized so that Spark knows its size before deciding whether to shuffle the lines.
        """
        dim_df = self._holding(columns)
        lookup_df = self.spec.linked(
            dim_df.withColumn(self.marker, F.lit(True)), *columns
        )
        if columns:
            return lookup_df if dim_df is self._keyed else materialize(lookup_df)
        # Even with no columns requested, the few duplicate business keys still fan out their order lines.
        duplicate_keys_df = (
            lookup_df.dropna().groupBy(self.link).count().where(F.col("count") > 1)
        )
        return materialize(
            explode_sequence(duplicate_keys_df, "count", "copy").select(self.link)
        )

    def irregular_links(self, lines_df: DataFrame) -> DataFrame:
        """Return the few join keys in ``lines_df`` with zero or multiple matches, and their ``count``."""
        key_counts_df = self.spec.linked(self._holding([])).groupBy(self.link).count()
        match_counts_df = (
            lines_df.select(self.link)
            .distinct()
            .join(key_counts_df, self.link, "left")
            .fillna({"count": 0})
        )
        return materialize(match_counts_df.where(F.col("count") != 1))

    def _holding(self, columns: Sequence[str]) -> DataFrame:
        """Return rows containing ``columns``, assigning and materializing surrogate keys on first use."""
        if self._keyed is None and self.spec.key in columns:
            self._keyed = self._with_keys(self._attributes())
        return self._attributes() if self._keyed is None else self._keyed

    def _with_keys(self, attributes_df: DataFrame) -> DataFrame:
        if self._dense_keys:
            return self.spec.numbered(attributes_df)
        return materialize(
            attributes_df.withColumn(self.spec.key, F.monotonically_increasing_id())
        )


# Both types expose ``link``, the join key between order lines and a lookup table, and ``marker``,
# the cheapest column to look up that is null if and only if an order line is unmatched.
Dimension = StoredDimension | DerivedDimension


@dataclass(frozen=True)
class Star:
    """A snapshot of the fact table and both dimensions, with the as-of date for analyses.

    ``lines`` contains every order line at least once, with the fact table's own columns. It is safe
    for min, max and distinct counts. Sums must include every fact row, so use the methods for those.
    """

    customers: Dimension
    products: Dimension
    lines: DataFrame
    as_of: date
    hot_keys: HotKeys

    @classmethod
    def _of(
        cls, customers: Dimension, products: Dimension, lines_df: DataFrame, as_of: date
    ) -> Star:
        return cls(
            customers,
            products,
            lines_df,
            as_of,
            HotKeys(lines_df, [customers.link, products.link]),
        )

    @classmethod
    def stored(cls, tables: Tables, as_of: date) -> Star:
        """Create a star schema from its three tables, keyed by name as in a warehouse's gold layer."""
        return cls._of(
            StoredDimension(DIM_CUSTOMERS, tables[DIM_CUSTOMERS.name]),
            StoredDimension(DIM_PRODUCTS, tables[DIM_PRODUCTS.name]),
            tables[gold.FACT_SALES],
            as_of,
        )

    @classmethod
    def derived(cls, silver: Tables, as_of: date, dense_keys: bool = True) -> Star:
        """Derive a star schema from the silver tables.

        If ``dense_keys`` is false, surrogate keys are unique but differ from the published 1 to N
        sequence. This avoids sorting the dimensions for analyses that count keys but never output them.
        """

        def build_customers() -> DataFrame:
            return gold.build_customer_attributes(
                silver[CUSTOMERS], silver[DEMOGRAPHICS], silver[LOCATIONS]
            )

        def build_products() -> DataFrame:
            return gold.build_product_attributes(silver[PRODUCTS], silver[CATEGORIES])

        return cls._of(
            DerivedDimension(DIM_CUSTOMERS, build_customers, dense_keys),
            DerivedDimension(DIM_PRODUCTS, build_products, dense_keys),
            gold.build_order_lines(silver[SALES]),
            as_of,
        )

    def frozen(self) -> Star:
        """Return this star schema materialized in scratch storage for reuse across analyses."""
        fact_df = materialize(self.sales())
        dim_tables = {
            dim.spec.name: dim.rows() for dim in (self.customers, self.products)
        }
        return Star.stored({**dim_tables, gold.FACT_SALES: fact_df}, self.as_of)

    def where(self, condition: Column) -> Star:
        """Return a star schema with the order lines filtered by a condition on their dates or measures."""
        return replace(self, lines=self.lines.where(condition))

    def dated(self) -> Star:
        """Return a star schema with only the order lines that have a non-null order date."""
        return self.where(F.isnotnull("order_date"))

    def sales(self, *columns: str) -> DataFrame:
        """Return one row per fact row, with the requested columns from the fact table or dimensions."""
        columns = columns or gold.FACT_COLUMNS
        columns_by_dim = {
            dim: [name for name in columns if name in dim.spec.columns]
            for dim in (self.products, self.customers)
        }
        return look_up(self.lines, self._lookups(columns_by_dim), self.hot_keys).select(
            *columns
        )

    def lines_with_matches(self, **dimensions: Dimension) -> DataFrame:
        """Return ``lines`` with a match count column for each dimension, named after its keyword.

        Only distinct keys are shuffled for the dimension join; the order lines themselves are joined
        only to the keys with zero or multiple matches.
        """
        lines_df = self.lines
        jobs = [partial(dim.irregular_links, lines_df) for dim in dimensions.values()]
        for (name, dim), match_counts_df in zip(
            dimensions.items(), list(run_concurrently(lines_df.sparkSession, jobs))
        ):
            match_count = F.isnotnull(dim.link).cast("bigint")
            if match_counts_df is not None:
                lines_df = look_up(
                    lines_df,
                    {dim.link: match_counts_df.toDF(dim.link, name)},
                    self.hot_keys,
                )
                match_count = F.coalesce(name, match_count)
            lines_df = lines_df.withColumn(name, match_count)
        return lines_df

    def per_customer(
        self, *columns: str, by: Sequence[ColumnOrName] = (), **measures: Column
    ) -> DataFrame:
        """Aggregate fact ``measures`` per customer row and ``by``, adding the customer's ``columns``.

        Order lines with no matching customer have ``matched`` set to false and null customer columns.
        They may span several output rows, which the caller should aggregate or filter out.
        """
        return self._per(self.customers, self.products, columns, by, measures)

    def per_product(
        self, *columns: str, by: Sequence[ColumnOrName] = (), **measures: Column
    ) -> DataFrame:
        """Like ``per_customer``, but aggregate per product dimension row."""
        return self._per(self.products, self.customers, columns, by, measures)

    def keys_in_use(self, key: str) -> DataFrame:
        """Return the values in one of the fact table's two foreign keys, without building the table."""
        aggregate_fn = (
            self.per_customer if key == DIM_CUSTOMERS.key else self.per_product
        )
        return aggregate_fn(key, lines=F.count("*")).where("matched").select(key)

    def _per(
        self,
        group_dim: Dimension,
        other_dim: Dimension,
        columns: Sequence[str],
        by: Sequence[ColumnOrName],
        measures: Mapping[str, Column],
    ) -> DataFrame:
        lookups = self._lookups(
            {group_dim: [group_dim.marker, *columns], other_dim: []}
        )
        group_lookup_df = lookups.pop(group_dim.link, None)
        agg_exprs = [measure.alias(name) for name, measure in measures.items()]
        summary_df = (
            look_up(self.lines, lookups, self.hot_keys)
            .groupBy(group_dim.link, *by)
            .agg(*agg_exprs)
        )
        if group_lookup_df is not None:
            summary_df = summary_df.join(group_lookup_df, group_dim.link, "left")
        return summary_df.withColumn("matched", F.isnotnull(group_dim.marker)).drop(
            _FOUND_COLUMN
        )

    def _lookups(
        self, columns_by_dim: Mapping[Dimension, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Build the lookup tables for the requested columns concurrently and return them by join key."""
        jobs = [partial(dim.lookup, columns) for dim, columns in columns_by_dim.items()]
        lookup_dfs = list(run_concurrently(self.lines.sparkSession, jobs))
        return {
            dim.link: lookup_df
            for dim, lookup_df in zip(columns_by_dim, lookup_dfs)
            if lookup_df is not None
        }


def read_silver(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> Tables:
    """Derive the silver tables from a snapshot's raw tables."""
    return build_silver_tables(read_bronze(spark, folder), as_of)


def read_star(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    dense_keys: bool = True,
) -> Star:
    """Derive the star schema from a snapshot's raw tables."""
    return Star.derived(read_silver(spark, folder, as_of), as_of, dense_keys)


def read_stored_star(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> Star:
    """Read a snapshot's prebuilt star schema as is, including any data quality issues from past loads."""
    stored_names = {
        DIM_CUSTOMERS.name: STORED_CUSTOMERS,
        DIM_PRODUCTS.name: STORED_PRODUCTS,
        gold.FACT_SALES: STORED_SALES,
    }
    return Star.stored(
        {
            name: read_table(spark, folder, stored_name)
            for name, stored_name in stored_names.items()
        },
        as_of,
    )
