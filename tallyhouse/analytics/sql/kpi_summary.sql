SELECT 'total_sales' AS measure_name, total_sales AS measure_value FROM total_sales
UNION ALL SELECT 'total_quantity', * FROM total_quantity
UNION ALL SELECT 'avg_price', * FROM avg_price
UNION ALL SELECT 'total_order', * FROM total_orders
UNION ALL SELECT 'total_number_of_product', count(product_name) FROM dim_products
UNION ALL SELECT 'total_customers', * FROM total_customers
