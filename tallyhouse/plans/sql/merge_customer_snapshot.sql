WITH merged AS (
    SELECT *, true AS is_active FROM next_silver_customers
    UNION ALL
    SELECT *, false FROM silver_customers ANTI JOIN next_silver_customers USING (cst_id)
)
SELECT row_number() OVER (ORDER BY earlier.cst_id IS NULL, merged.cst_id) AS customer_key, merged.*
FROM merged
LEFT JOIN silver_customers earlier ON earlier.cst_id = merged.cst_id
