WITH category_texts AS (
    SELECT 'erp_px_cat_g1v2', unnest(['cat', 'subcat', 'maintenance']), unnest([cat, subcat, maintenance])
    FROM erp_px_cat_g1v2
),
cells (layer, table_name, column_name, column_value) AS (
    SELECT 'bronze', 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'bronze', 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'bronze', 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
    UNION ALL SELECT 'bronze', * FROM category_texts
    UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_gndr', cst_gndr FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_prd_info', 'prd_line', prd_line FROM silver_products
    UNION ALL SELECT 'silver', 'erp_cust_az12', 'gen', gen FROM silver_demographics
    UNION ALL SELECT 'silver', 'erp_loc_a101', 'cntry', cntry FROM silver_locations
    UNION ALL SELECT 'silver', * FROM category_texts
)
SELECT *, count(*) AS row_count
FROM cells
GROUP BY ALL
