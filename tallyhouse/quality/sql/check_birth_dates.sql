SELECT layer, cid, bdate
FROM (SELECT 'bronze' AS layer, * FROM erp_cust_az12 UNION ALL SELECT 'silver', * FROM silver_demographics)
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2024-01-01'
