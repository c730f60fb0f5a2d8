SELECT lines.*, merged.customer_key, merged.cst_id IS NOT NULL AND earlier.cst_id IS NULL AS backfilled
FROM silver_sales lines
LEFT JOIN merge_customer_snapshot merged ON merged.cst_id = lines.sls_cust_id
LEFT JOIN silver_customers earlier ON earlier.cst_id = lines.sls_cust_id
