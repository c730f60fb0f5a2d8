SELECT category, count(*) AS total_product
FROM dim_products
GROUP BY ALL
