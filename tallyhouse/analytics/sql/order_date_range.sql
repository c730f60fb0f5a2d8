SELECT *, year(last_order_date) - year(first_order_date) AS year_sales_available
FROM (SELECT min(order_date), max(order_date) FROM fact_sales) AS span (first_order_date, last_order_date)
