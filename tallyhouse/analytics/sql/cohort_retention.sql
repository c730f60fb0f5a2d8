WITH cohorts AS (
    SELECT customer_key, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM dated_sales
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month,
       date_diff('month', cohort_month, order_date)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_key) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(sales_amount)::BIGINT AS total_sales
FROM dated_sales
JOIN cohorts USING (customer_key)
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
