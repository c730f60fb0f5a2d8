WITH checked (table_name, check_name, rows_checked) AS (
    SELECT 'crm_cust_info', unnest(['check_primary_keys', 'check_whitespace']), count(*)
    FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info',
           unnest(['check_primary_keys', 'check_whitespace', 'check_unknown_category',
                   'check_unsold_products', 'check_product_cost', 'check_validity_order']),
           count(*)
    FROM crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details', unnest(['check_int_dates', 'check_date_sequence', 'check_measures']), count(*)
    FROM crm_sales_details
    UNION ALL
    SELECT 'erp_cust_az12', unnest(['check_key_prefix', 'check_birth_dates']), count(*)
    FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_px_cat_g1v2', 'check_whitespace', count(*)
    FROM erp_px_cat_g1v2
)
SELECT checked.*, coalesce(failing, 0) AS rows_failing, failing IS NULL AS passed
FROM checked
LEFT JOIN (SELECT * FROM failing_row_counts WHERE layer = 'bronze') USING (table_name, check_name)
