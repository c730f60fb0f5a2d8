SELECT 'distinct_countries' AS analysis_name, count(*) AS row_count FROM distinct_countries
UNION ALL SELECT 'product_hierarchy', count(*) FROM product_hierarchy
UNION ALL SELECT 'order_date_range', count(*) FROM order_date_range
UNION ALL SELECT 'customer_age_range', count(*) FROM customer_age_range
UNION ALL SELECT 'kpi_summary', count(*) FROM kpi_summary
UNION ALL SELECT 'entity_counts', count(*) FROM entity_counts
UNION ALL SELECT 'customers_by_country', count(*) FROM customers_by_country
UNION ALL SELECT 'customers_by_gender', count(*) FROM customers_by_gender
UNION ALL SELECT 'products_by_category', count(*) FROM products_by_category
UNION ALL SELECT 'avg_cost_by_category', count(*) FROM avg_cost_by_category
UNION ALL SELECT 'revenue_by_category', count(*) FROM revenue_by_category
UNION ALL SELECT 'revenue_by_customer', count(*) FROM revenue_by_customer
UNION ALL SELECT 'quantity_by_country', count(*) FROM quantity_by_country
UNION ALL SELECT 'category_share', count(*) FROM category_share
UNION ALL SELECT 'top_products', count(*) FROM top_products
UNION ALL SELECT 'bottom_products', count(*) FROM bottom_products
UNION ALL SELECT 'top_customers', count(*) FROM top_customers
UNION ALL SELECT 'fewest_order_customers', count(*) FROM fewest_order_customers
UNION ALL SELECT 'sales_by_year', count(*) FROM sales_by_year
UNION ALL SELECT 'sales_by_month_of_year', count(*) FROM sales_by_month_of_year
UNION ALL SELECT 'sales_by_year_month', count(*) FROM sales_by_year_month
UNION ALL SELECT 'running_sales_monthly', count(*) FROM running_sales_monthly
UNION ALL SELECT 'running_sales_yearly', count(*) FROM running_sales_yearly
UNION ALL SELECT 'product_yoy', count(*) FROM product_yoy
UNION ALL SELECT 'product_cost_segments', count(*) FROM product_cost_segments
UNION ALL SELECT 'customer_segments', count(*) FROM customer_segments
