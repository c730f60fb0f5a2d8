SELECT date_trunc('month', order_date)::DATE AS order_month,
       country,
       count(*) AS line_count,
       avg(shipping_date - order_date) AS avg_days,
       list_sort(list(shipping_date - order_date))[(count(*) + 1) // 2]::INT AS median_days,
       list_sort(list(shipping_date - order_date))[(count(*) * 95 + 99) // 100]::INT AS p95_days,
       count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM dated_sales
WHERE shipping_date >= order_date
GROUP BY ALL
