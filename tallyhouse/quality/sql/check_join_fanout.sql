WITH business_keys (table_name, business_key) AS (
    SELECT 'dim_customers', customer_id::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_products', upper(rtrim(product_number, ' ')) FROM dim_products
)
SELECT *, count(*) AS duplicate_count
FROM business_keys
GROUP BY ALL
HAVING duplicate_count > 1
