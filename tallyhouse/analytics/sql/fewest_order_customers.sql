SELECT customer_key, first_name, last_name, count(DISTINCT order_number) AS total_order
FROM described_sales
GROUP BY ALL
ORDER BY total_order, customer_key NULLS FIRST
LIMIT 3
