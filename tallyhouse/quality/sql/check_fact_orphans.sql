SELECT *,
       CASE WHEN customer_key IS NOT NULL THEN 'product'
            WHEN product_key IS NOT NULL THEN 'customer'
            ELSE 'both' END AS missing
FROM fact_sales
WHERE product_key IS NULL OR customer_key IS NULL
