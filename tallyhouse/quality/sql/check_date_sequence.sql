SELECT * EXCLUDE (sls_sales, sls_quantity, sls_price)
FROM (
    SELECT 'bronze' AS layer, * FROM crm_sales_details
    UNION ALL
    SELECT 'silver', * REPLACE (
        strftime(sls_order_dt, '%Y%m%d')::INT AS sls_order_dt,
        strftime(sls_ship_dt, '%Y%m%d')::INT AS sls_ship_dt,
        strftime(sls_due_dt, '%Y%m%d')::INT AS sls_due_dt
    )
    FROM silver_sales
)
WHERE least(sls_ship_dt, sls_due_dt) < sls_order_dt
