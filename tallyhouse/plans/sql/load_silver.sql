WITH written (table_name, cells) AS (
    SELECT 'crm_cust_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_products
    UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_px_cat_g1v2
),
sources (table_name, bronze_rows) AS (
    SELECT 'crm_cust_info', count(*) FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
)
SELECT table_name,
       bronze_rows,
       count(cells) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_count,
       coalesce(sum(len([cell FOR cell IN cells IF cell = 'n/a'])), 0)::BIGINT AS na_count
FROM sources
LEFT JOIN written USING (table_name)
GROUP BY table_name, bronze_rows
