WITH accepted AS (
    SELECT file_name,
           count(*) AS accepted,
           count(*) FILTER (
               sls_order_dt NOT BETWEEN 10000000 AND 99999999
               OR try_strptime(sls_order_dt::VARCHAR, '%Y%m%d') IS NULL
           ) AS undated,
           sum(if(sls_sales > 0 AND (sls_sales <> expected) IS NOT TRUE, sls_sales, expected))::BIGINT
               AS total_sales
    FROM (SELECT *, sls_quantity * abs(sls_price::BIGINT) AS expected FROM accepted_sales_lines)
    GROUP BY file_name
)
SELECT file_name, coalesce(accepted, 0) AS accepted_count, rejected_count,
       coalesce(undated, 0) AS undated_count, total_sales
FROM (
    SELECT file_name, count(reason) AS rejected_count
    FROM checked_feed_lines
    WHERE feed = 'crm_sales_details'
    GROUP BY file_name
)
LEFT JOIN accepted USING (file_name)
