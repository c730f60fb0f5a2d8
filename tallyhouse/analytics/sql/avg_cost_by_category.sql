SELECT category, (sum(cost) // count(*))::BIGINT AS avg_cost
FROM dim_products
GROUP BY ALL
