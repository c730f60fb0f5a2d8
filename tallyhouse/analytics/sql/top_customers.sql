SELECT *
FROM revenue_by_customer
ORDER BY total_revenue DESC NULLS LAST, customer_key NULLS FIRST
LIMIT 10
