SELECT *
FROM described_sales
WHERE order_date IS NOT NULL
