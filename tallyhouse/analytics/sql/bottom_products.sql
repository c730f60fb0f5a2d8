SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue
FROM described_sales
GROUP BY ALL
ORDER BY total_revenue NULLS FIRST, product_name NULLS FIRST
LIMIT 5
