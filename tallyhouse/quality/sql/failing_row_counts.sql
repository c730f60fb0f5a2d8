WITH failures (layer, table_name, check_name, n) AS (
    SELECT layer, table_name, 'check_primary_keys', row_count FROM check_primary_keys
    UNION ALL SELECT layer, 'crm_prd_info', 'check_product_cost', 1 FROM check_product_cost
    UNION ALL SELECT layer, 'crm_prd_info', 'check_validity_order', 1 FROM check_validity_order
    UNION ALL SELECT layer, 'crm_sales_details', 'check_date_sequence', 1 FROM check_date_sequence
    UNION ALL SELECT layer, 'crm_sales_details', 'check_measures', line_count FROM check_measures
    UNION ALL SELECT layer, 'erp_cust_az12', 'check_key_prefix', 1 FROM check_key_prefix
    UNION ALL SELECT layer, 'erp_cust_az12', 'check_birth_dates', 1 FROM check_birth_dates
    UNION ALL SELECT 'bronze', 'crm_prd_info', 'check_unknown_category', 1 FROM check_unknown_category
    UNION ALL SELECT 'bronze', 'crm_prd_info', 'check_unsold_products', 1 FROM check_unsold_products
    UNION ALL SELECT 'bronze', 'crm_sales_details', 'check_int_dates', 1 FROM check_int_dates
    UNION ALL
    SELECT layer, table_name, 'check_whitespace', 1
    FROM (
        SELECT 'bronze', 'crm_cust_info', [cst_firstname, cst_lastname] FROM crm_cust_info
        UNION ALL SELECT 'bronze', 'crm_prd_info', [prd_nm] FROM crm_prd_info
        UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', [cat, subcat, maintenance] FROM erp_px_cat_g1v2
        UNION ALL SELECT 'silver', 'crm_cust_info', [cst_firstname, cst_lastname] FROM silver_customers
        UNION ALL SELECT 'silver', 'crm_prd_info', [prd_nm] FROM silver_products
    ) AS named (layer, table_name, texts)
    WHERE list_bool_or([text LIKE ' %' OR text LIKE '% ' FOR text IN texts])
)
SELECT layer, table_name, check_name, sum(n)::BIGINT AS failing
FROM failures
GROUP BY ALL
