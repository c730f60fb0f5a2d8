SELECT sls_order_dt AS order_date,
       count(*) AS line_count,
       count(*) FILTER (repaired) AS repaired_lines,
       sum(sls_sales)::BIGINT AS total_sales,
       sum(sls_quantity)::BIGINT AS total_quantity
FROM repair_measures
GROUP BY ALL
