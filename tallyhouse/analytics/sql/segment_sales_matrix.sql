SELECT customer_segment, age_group, product_segment,
       sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       count(DISTINCT product_key) AS total_products
FROM dated_sales
JOIN customer_activity USING (customer_key)
JOIN report_products USING (product_key)
GROUP BY ALL
