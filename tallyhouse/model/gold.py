"""Gold layer star schema: the sales fact table and the customer and product dimensions.

Source keys are not guaranteed to be unique. A duplicate ERP key fans out the customer or product
and its order lines. Nothing is silently deduplicated; ``check_join_fanout`` reports such keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import match_key
from tallyhouse.operators.modeling import (
    assign_surrogate_key,
    filter_current_versions,
    enrich,
    resolve_by_precedence,
)
from tallyhouse.operators.skew import HotKeys, look_up, prune_lookup_table


@dataclass(frozen=True)
class DimensionSpec:
    """Defines a dimension's columns and how order lines join to it."""

    name: str
    key: str
    key_order: tuple[str, ...]
    # Maps each attribute column to its source column in the enriched silver data.
    attributes: Mapping[str, str]
    business_key: str
    sales_column: str
    comparable: Callable[[str], Column]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    @property
    def link(self) -> str:
        """The name of the join key column, which holds the normalized business key."""
        return f"_{self.business_key}"

    def linked(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the join key and the given columns from dimension rows."""
        return df.select(self.comparable(self.business_key).alias(self.link), *columns)

    def numbered(self, df: DataFrame) -> DataFrame:
        return assign_surrogate_key(df, self.key_order, self.key)


DIM_CUSTOMERS = DimensionSpec(
    name="dim_customers",
    key="customer_key",
    key_order=("customer_id", "country", "gender", "birth_date"),
    attributes={
        "customer_id": "cst_id",
        "customer_number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "country": "cntry",
        "marital_status": "cst_marital_status",
        "gender": "new_gen",
        "birth_date": "bdate",
        "create_date": "cst_create_date",
    },
    business_key="customer_id",
    sales_column="sls_cust_id",
    comparable=F.col,
)

DIM_PRODUCTS = DimensionSpec(
    name="dim_products",
    key="product_key",
    key_order=(
        "start_date",
        "product_id",
        "product_number",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
    attributes={
        "product_id": "prd_id",
        "product_number": "prd_key",
        "product_name": "prd_nm",
        "category_id": "cat_id",
        "category": "cat",
        "subcategory": "subcat",
        "maintenance": "maintenance",
        "cost": "prd_cost",
        "product_line": "prd_line",
        "start_date": "prd_start_dt",
    },
    business_key="product_number",
    sales_column="sls_prd_key",
    comparable=match_key,
)

FACT_SALES = "fact_sales"

# Maps each fact column, other than the foreign keys, to its silver source column.
_LINE_COLUMNS = {
    "order_number": "sls_ord_num",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}

FACT_COLUMNS = ("order_number", "product_key", "customer_key", *list(_LINE_COLUMNS)[1:])


def _alias_columns(column_mapping: Mapping[str, str]) -> list[Column]:
    return [F.col(source).alias(name) for name, source in column_mapping.items()]


def join_demographics(
    customers: DataFrame, demographics: DataFrame, *extra_tables: DataFrame
) -> DataFrame:
    """Enrich silver customers with the ERP's ``bdate`` and ``gen`` and the resolved gender, ``new_gen``.

    The CRM is the source of truth for gender; the ERP only fills in missing values. Any ERP tables in
    ``extra_tables`` are also joined on ``cid``, without shuffling the customers again.
    """
    enriched_df = enrich(
        customers,
        "cst_key",
        [demographics.select("cid", "bdate", "gen"), *extra_tables],
        "cid",
    )
    return resolve_by_precedence(enriched_df, ["cst_gndr", "gen"], "new_gen")


def build_customer_attributes(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension rows without surrogate keys."""
    enriched_df = join_demographics(
        customers, demographics, locations.select("cid", "cntry")
    )
    return enriched_df.select(*_alias_columns(DIM_CUSTOMERS.attributes))


def build_product_attributes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension rows without surrogate keys."""
    return (
        filter_current_versions(products, "prd_end_dt")
        .transform(
            enrich,
            "cat_id",
            categories.select("id", "cat", "subcat", "maintenance"),
            "id",
        )
        .select(*_alias_columns(DIM_PRODUCTS.attributes))
    )


def build_order_lines(sales: DataFrame) -> DataFrame:
    """Rename silver sales columns to their fact table names and add both dimensions' join keys."""
    join_keys = [
        spec.comparable(spec.sales_column).alias(spec.link)
        for spec in (DIM_PRODUCTS, DIM_CUSTOMERS)
    ]
    return sales.select(*_alias_columns(_LINE_COLUMNS), *join_keys)


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return CRM customers with dense surrogate keys and ERP birth date, fallback gender and country."""
    return DIM_CUSTOMERS.numbered(
        build_customer_attributes(customers, demographics, locations)
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the current version of each product with its category and a dense surrogate key."""
    return DIM_PRODUCTS.numbered(build_product_attributes(products, categories))


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame, narrow: bool = False
) -> DataFrame:
    """Build the sales fact table by replacing the natural keys of silver sales with surrogate keys.

    Every order line is kept: a key is null where the dimension has no match. Only the two key columns
    of each dimension are joined. Dimensions grow over time, so they are broadcast only while small
    enough; otherwise the order lines are shuffled in compressed batches, with hot customer and product
    keys salted. For a small batch of sales, ``narrow`` instead prunes the dimensions to the keys in the
    batch, which avoids shuffling them.
    """
    lines_df = build_order_lines(sales)
    lookups = {
        spec.link: spec.linked(dim_df, spec.key)
        for spec, dim_df in ((DIM_PRODUCTS, products), (DIM_CUSTOMERS, customers))
    }
    if narrow:
        lookups = {
            join_key: prune_lookup_table(lookup_df, lines_df, join_key)
            for join_key, lookup_df in lookups.items()
        }
    hot_keys = HotKeys(lines_df, lookups)
    for join_key, lookup_df in lookups.items():
        # Spark cannot prune columns inside a packed batch, so drop each join key right after its join.
        lines_df = look_up(
            lines_df, {join_key: lookup_df}, hot_keys, packed=not narrow
        ).drop(join_key)
    return lines_df.select(*FACT_COLUMNS)
