SELECT file_name,
       field_values[1] AS sls_ord_num,
       field_values[2] AS sls_prd_key,
       try_cast(field_values[3] AS BIGINT) AS sls_cust_id,
       try_cast(field_values[4] AS INT) AS sls_order_dt,
       try_cast(field_values[5] AS INT) AS sls_ship_dt,
       try_cast(field_values[6] AS INT) AS sls_due_dt,
       try_cast(field_values[7] AS INT) AS sls_sales,
       try_cast(field_values[8] AS INT) AS sls_quantity,
       try_cast(field_values[9] AS INT) AS sls_price
FROM checked_feed_lines
WHERE feed = 'crm_sales_details' AND reason IS NULL
