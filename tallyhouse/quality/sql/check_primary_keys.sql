WITH ids (layer, table_name, key_value) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_id FROM silver_products
)
SELECT layer, table_name, key_value, count(*) AS row_count
FROM ids
GROUP BY layer, table_name, key_value
HAVING row_count > 1 OR key_value IS NULL
