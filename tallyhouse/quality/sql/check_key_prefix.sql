SELECT *
FROM (SELECT 'bronze' AS layer, * FROM erp_cust_az12 UNION ALL SELECT 'silver', * FROM silver_demographics)
WHERE upper(cid[:3]) = 'NAS'
