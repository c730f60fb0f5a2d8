-- Ratios are taken in units of 1e-20 and their mean is cut to 1e-15, so that exact halves stay halves.
WITH ratios AS (
    SELECT *, sales_amount * 100000000000000000000::HUGEINT // nullif(quantity, 0) AS ratio
    FROM dated_sales
),
totals AS (
    SELECT product_key, product_name, category, subcategory, cost,
           min(order_date) AS first_sale_date,
           max(order_date) AS last_sale_date,
           count(DISTINCT order_number) AS total_orders,
           sum(sales_amount)::BIGINT AS total_sales,
           sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT customer_key) AS total_customers,
           sum(ratio) // count(ratio) AS mean_ratio
    FROM ratios
    GROUP BY ALL
)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       date_diff('month', last_sale_date, DATE '2024-01-01')::INT AS recency_in_months,
       if(total_sales > 50000, 'High-Performer', if(total_sales >= 10000, 'Mid-Range', 'Low-Performer'))
           AS product_segment,
       date_diff('month', first_sale_date, last_sale_date)::INT AS lifespan,
       total_orders, total_sales, total_quantity, total_customers,
       sign(mean_ratio) * ((abs(mean_ratio) + 5000000000000050000) // 10000000000000000000) / 10
           AS avg_selling_price,
       if(total_orders = 0, 0, total_sales // nullif(total_orders, 0)) AS avg_order_revenue,
       if(lifespan = 0, total_sales, total_sales // nullif(lifespan, 0)) AS avg_monthly_revenue
FROM totals
