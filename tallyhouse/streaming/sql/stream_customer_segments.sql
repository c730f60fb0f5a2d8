SELECT sls_cust_id AS customer_id,
       min(sls_order_dt) AS first_order,
       max(sls_order_dt) AS last_order,
       sum(sls_sales)::BIGINT AS total_sales,
       date_diff('month', first_order, last_order)::INT AS life_span_month,
       if(
           life_span_month >= 12 AND total_sales IS NOT NULL,
           if(total_sales > 5000, 'VIP_customer', 'Regular_customer'),
           'new_customer'
       ) AS customer_segment
FROM silver_sales
WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
GROUP BY sls_cust_id
