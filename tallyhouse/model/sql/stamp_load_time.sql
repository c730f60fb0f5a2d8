SELECT *, TIMESTAMP '2024-01-01 00:00:00' AS dwh_create_date
FROM silver_customers
