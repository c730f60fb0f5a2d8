SELECT country, sum(quantity)::BIGINT AS total_quantity
FROM described_sales
GROUP BY ALL
