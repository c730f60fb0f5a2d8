SELECT * REPLACE (if(upper(cid[:3]) = 'NAS', cid[4:], cid) AS cid)
FROM erp_cust_az12
