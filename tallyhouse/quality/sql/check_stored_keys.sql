WITH surrogate_keys (table_name, surrogate_key) AS (
    SELECT 'dim_customers', customer_key FROM stored_dim_customers
    UNION ALL SELECT 'dim_products', product_key FROM stored_dim_products
)
SELECT *, count(*) AS duplicate_count
FROM surrogate_keys
GROUP BY ALL
HAVING duplicate_count > 1
