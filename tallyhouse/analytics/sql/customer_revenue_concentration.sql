SELECT customer_key,
       total_revenue,
       row_number() OVER ranking AS revenue_rank,
       (sum(total_revenue) OVER ranking)::BIGINT AS running_revenue,
       sum(total_revenue) OVER ranking / sum(total_revenue) OVER () AS running_share
FROM revenue_by_customer
WHERE customer_key IS NOT NULL AND total_revenue > 0
WINDOW ranking AS (ORDER BY total_revenue DESC, customer_key)
