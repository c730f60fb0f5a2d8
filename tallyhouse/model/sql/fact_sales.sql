SELECT *
FROM (
    SELECT sls_ord_num, product_key, customer_key, line.* EXCLUDE (sls_ord_num, sls_prd_key, sls_cust_id)
    FROM silver_sales line
    LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
    LEFT JOIN dim_customers ON customer_id = sls_cust_id
) AS keyed (
    order_number, product_key, customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price
)
