WITH buyers AS (
    SELECT customer_key,
           sum(sales_amount) AS spending,
           date_diff('month', min(order_date), max(order_date)) >= 12 AS loyal
    FROM fact_sales
    GROUP BY ALL
)
SELECT if(loyal AND spending IS NOT NULL, if(spending > 5000, 'VIP_customer', 'Regular_customer'), 'new_customer')
           AS customer_segment,
       count(customer_key) AS total_customer
FROM buyers
GROUP BY ALL
