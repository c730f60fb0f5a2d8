WITH checked (table_name, check_name, rows_checked) AS (
    SELECT 'crm_cust_info', unnest(['check_primary_keys', 'check_whitespace']), count(*)
    FROM silver_customers
    UNION ALL
    SELECT 'crm_prd_info',
           unnest(['check_primary_keys', 'check_whitespace', 'check_product_cost', 'check_validity_order']),
           count(*)
    FROM silver_products
    UNION ALL
    SELECT 'crm_sales_details', unnest(['check_date_sequence', 'check_measures']), count(*)
    FROM silver_sales
    UNION ALL
    SELECT 'erp_cust_az12', unnest(['check_key_prefix', 'check_birth_dates']), count(*)
    FROM silver_demographics
)
SELECT checked.*, coalesce(failing, 0) AS rows_failing, failing IS NULL AS passed
FROM checked
LEFT JOIN (SELECT * FROM failing_row_counts WHERE layer = 'silver') USING (table_name, check_name)
