WITH product_holders AS (
    SELECT product_key, count(*) AS products FROM (SELECT DISTINCT * FROM stored_dim_products) GROUP BY ALL
), customer_holders AS (
    SELECT customer_key, count(*) AS customers FROM (SELECT DISTINCT * FROM stored_dim_customers) GROUP BY ALL
)
SELECT order_number,
       if(products = 1, lines.product_key, NULL) AS product_key,
       if(customers = 1, lines.customer_key, NULL) AS customer_key,
       order_date, shipping_date, due_date, sales_amount, quantity, price,
       CASE WHEN lines.product_key IS NULL THEN 'missing'
            WHEN products IS NULL THEN 'dangling'
            WHEN products > 1 THEN 'ambiguous' END AS product_fault,
       CASE WHEN lines.customer_key IS NULL THEN 'missing'
            WHEN customers IS NULL THEN 'dangling'
            WHEN customers > 1 THEN 'ambiguous' END AS customer_fault
FROM stored_fact_sales lines
LEFT JOIN product_holders USING (product_key)
LEFT JOIN customer_holders USING (customer_key)
