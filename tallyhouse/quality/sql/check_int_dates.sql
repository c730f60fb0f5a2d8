SELECT * EXCLUDE (sls_sales, sls_quantity, sls_price)
FROM crm_sales_details
WHERE list_bool_or([
    n NOT BETWEEN 10000000 AND 99999999 OR try_strptime(n::VARCHAR, '%Y%m%d') IS NULL
    FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt] IF n IS NOT NULL
])
