WITH years (order_date, total_sales, mean_price) AS (
    SELECT date_trunc('year', order_date)::DATE, sum(sales_amount)::BIGINT, sum(price) // count(price)
    FROM dated_sales
    GROUP BY ALL
)
SELECT this.order_date,
       this.total_sales,
       sum(so_far.total_sales)::BIGINT AS running_total_sale,
       (sum(so_far.mean_price) // count(so_far.mean_price))::BIGINT AS moving_avg_price
FROM years this
JOIN years so_far ON so_far.order_date <= this.order_date
GROUP BY ALL
