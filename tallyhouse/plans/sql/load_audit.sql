SELECT 'bronze' AS layer, table_name, 'loaded' AS status, row_count, rejected_count, NULL::VARCHAR AS error
FROM load_bronze
UNION ALL
SELECT 'silver', table_name, 'loaded', row_count, NULL, NULL
FROM load_bronze
WHERE table_name <> 'crm_cust_info'
UNION ALL
SELECT 'silver', 'crm_cust_info', 'loaded', count(DISTINCT try_cast(field_values[1] AS BIGINT)), NULL, NULL
FROM checked_feed_lines
WHERE feed = 'crm_cust_info' AND reason IS NULL
