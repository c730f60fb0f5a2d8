SELECT customer_number, customer_name, age, age_group, customer_segment,
       total_orders, total_sales, total_quantity, total_products, last_order, recency, life_span_month,
       if(total_sales = 0, 0, total_sales // nullif(total_orders, 0)) AS avg_order_value,
       if(life_span_month = 0, 0, total_sales // nullif(life_span_month, 0)) AS avg_monthly_spend
FROM customer_activity
