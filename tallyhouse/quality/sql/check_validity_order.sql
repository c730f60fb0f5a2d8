SELECT *
FROM (
    SELECT 'bronze' AS layer, prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info
    UNION ALL SELECT 'silver', prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products
)
WHERE prd_start_dt > prd_end_dt
