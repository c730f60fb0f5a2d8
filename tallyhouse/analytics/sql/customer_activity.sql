WITH totals AS (
    SELECT customer_key,
           customer_number,
           concat(first_name, ' ', last_name) AS customer_name,
           (2024 - year(birth_date))::INT AS age,
           count(DISTINCT order_number) AS total_orders,
           sum(sales_amount)::BIGINT AS total_sales,
           sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT product_key) AS total_products,
           min(order_date) AS first_order,
           max(order_date) AS last_order
    FROM dated_sales
    GROUP BY ALL
)
SELECT *,
       date_diff('month', last_order, DATE '2024-01-01')::INT AS recency,
       date_diff('month', first_order, last_order)::INT AS life_span_month,
       coalesce(['under 20', '20-29', '30-39', '40-49'][if(age < 20, 1, age // 10)], '50 and above')
           AS age_group,
       if(
           life_span_month >= 12 AND total_sales IS NOT NULL,
           if(total_sales > 5000, 'VIP_customer', 'Regular_customer'),
           'new_customer'
       ) AS customer_segment
FROM totals
