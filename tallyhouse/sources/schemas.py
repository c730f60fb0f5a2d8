"""Raw table names and schemas. The sources enforce no constraints, so every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Tables are named <source system>_<entity> in both the bronze and silver layers.
CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

NEXT_CUSTOMER_EXPORT = "crm_cust_info_next"
FEED_LINES = "feed_lines"

# An externally loaded star schema with no guarantee of key uniqueness or referential integrity.
STORED_CUSTOMERS = "stored_dim_customers"
STORED_PRODUCTS = "stored_dim_products"
STORED_SALES = "stored_fact_sales"

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_SCHEMAS = {
    CUSTOMERS: _table(
        cst_id=LongType(),
        cst_key=StringType(),
        cst_firstname=StringType(),
        cst_lastname=StringType(),
        cst_marital_status=StringType(),
        cst_gndr=StringType(),
        cst_create_date=DateType(),
    ),
    PRODUCTS: _table(
        prd_id=LongType(),
        prd_key=StringType(),
        prd_nm=StringType(),
        prd_cost=IntegerType(),
        prd_line=StringType(),
        prd_start_dt=TimestampNTZType(),
        prd_end_dt=TimestampNTZType(),
    ),
    SALES: _table(
        sls_ord_num=StringType(),
        sls_prd_key=StringType(),
        sls_cust_id=LongType(),
        sls_order_dt=IntegerType(),
        sls_ship_dt=IntegerType(),
        sls_due_dt=IntegerType(),
        sls_sales=IntegerType(),
        sls_quantity=IntegerType(),
        sls_price=IntegerType(),
    ),
    DEMOGRAPHICS: _table(cid=StringType(), bdate=DateType(), gen=StringType()),
    LOCATIONS: _table(cid=StringType(), cntry=StringType()),
    CATEGORIES: _table(
        id=StringType(), cat=StringType(), subcat=StringType(), maintenance=StringType()
    ),
}

SNAPSHOT_SCHEMAS = {
    **FEED_SCHEMAS,
    NEXT_CUSTOMER_EXPORT: FEED_SCHEMAS[CUSTOMERS],
    FEED_LINES: _table(
        line_id=LongType(),
        feed=StringType(),
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    ),
    STORED_CUSTOMERS: _table(
        customer_key=LongType(),
        customer_id=LongType(),
        customer_number=StringType(),
        first_name=StringType(),
        last_name=StringType(),
        country=StringType(),
        marital_status=StringType(),
        gender=StringType(),
        birth_date=DateType(),
        create_date=DateType(),
    ),
    STORED_PRODUCTS: _table(
        product_key=LongType(),
        product_id=LongType(),
        product_number=StringType(),
        product_name=StringType(),
        category_id=StringType(),
        category=StringType(),
        subcategory=StringType(),
        maintenance=StringType(),
        cost=IntegerType(),
        product_line=StringType(),
        start_date=DateType(),
    ),
    STORED_SALES: _table(
        order_number=StringType(),
        product_key=LongType(),
        customer_key=LongType(),
        order_date=DateType(),
        shipping_date=DateType(),
        due_date=DateType(),
        sales_amount=LongType(),
        quantity=IntegerType(),
        price=LongType(),
    ),
}
