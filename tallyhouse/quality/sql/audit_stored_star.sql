WITH lines AS (
    SELECT (product_key IN (SELECT product_key FROM stored_dim_products)) IS NOT TRUE AS no_product,
           (customer_key IN (SELECT customer_key FROM stored_dim_customers)) IS NOT TRUE AS no_customer
    FROM stored_fact_sales
),
verdicts (table_name, check_name, fails) AS (
    SELECT 'dim_customers', 'surrogate_key_repeated', count(*) OVER (PARTITION BY customer_key) > 1
    FROM stored_dim_customers
    UNION ALL
    SELECT 'dim_customers', 'business_key_repeated', count(*) OVER (PARTITION BY customer_id) > 1
    FROM stored_dim_customers
    UNION ALL
    SELECT 'dim_products', 'surrogate_key_repeated', count(*) OVER (PARTITION BY product_key) > 1
    FROM stored_dim_products
    UNION ALL
    SELECT 'dim_products', 'business_key_repeated',
           count(*) OVER (PARTITION BY upper(rtrim(product_number, ' '))) > 1
    FROM stored_dim_products
    UNION ALL
    SELECT 'fact_sales', 'missing_product', no_product
    FROM lines
    UNION ALL
    SELECT 'fact_sales', 'missing_product_or_customer', no_product OR no_customer
    FROM lines
),
checks (table_name, check_name) AS (
    SELECT 'dim_customers', unnest(['surrogate_key_repeated', 'business_key_repeated'])
    UNION ALL SELECT 'dim_products', unnest(['surrogate_key_repeated', 'business_key_repeated'])
    UNION ALL SELECT 'fact_sales', unnest(['missing_product', 'missing_product_or_customer'])
)
SELECT table_name, check_name, count(fails) AS rows_checked,
       count(*) FILTER (fails) AS rows_failing, rows_failing = 0 AS passed
FROM checks
LEFT JOIN verdicts USING (table_name, check_name)
GROUP BY table_name, check_name
