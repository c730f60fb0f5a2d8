SELECT (sum(price) // count(price))::BIGINT AS avg_price
FROM fact_sales
