SELECT *
FROM silver_customers
JOIN (SELECT cst_id, count(*) AS record_count FROM crm_cust_info GROUP BY ALL) USING (cst_id)
