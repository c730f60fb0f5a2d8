SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       count(*) AS line_count,
       sum(sls_sales)::BIGINT AS total_sales,
       sum(sls_quantity)::BIGINT AS total_quantity,
       count(DISTINCT sls_ord_num) AS total_orders,
       count(DISTINCT sls_cust_id) AS total_customers
FROM silver_sales
GROUP BY ALL
