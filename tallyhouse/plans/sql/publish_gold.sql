SELECT 'dim_customers' AS table_name, count(*) AS row_count, NULL::BIGINT AS total_sales FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
UNION ALL SELECT 'fact_sales', count(*), sum(sales_amount)::BIGINT FROM fact_sales
UNION ALL SELECT 'report_customers', count(*), sum(total_sales)::BIGINT FROM report_customers
UNION ALL SELECT 'report_products', count(*), sum(total_sales)::BIGINT FROM report_products
