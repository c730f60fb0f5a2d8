SELECT layer, sls_sales, sls_quantity, sls_price, count(*) AS line_count
FROM (
    SELECT 'bronze' AS layer, sls_sales, sls_quantity, sls_price FROM crm_sales_details
    UNION ALL SELECT 'silver', sls_sales, sls_quantity, sls_price FROM silver_sales
)
WHERE (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price)
      IS NOT TRUE
GROUP BY ALL
