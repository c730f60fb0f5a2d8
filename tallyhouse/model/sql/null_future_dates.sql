SELECT * REPLACE (if(bdate <= DATE '2024-01-01', bdate, NULL) AS bdate)
FROM erp_cust_az12
