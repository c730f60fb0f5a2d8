WITH months (order_date, total_sales) AS (
    SELECT date_trunc('month', order_date)::DATE, sum(sales_amount)::BIGINT FROM dated_sales GROUP BY ALL
)
SELECT *,
       (SELECT sum(total_sales) FROM months WHERE order_date <= this.order_date)::BIGINT
           AS running_total_sale
FROM months this
