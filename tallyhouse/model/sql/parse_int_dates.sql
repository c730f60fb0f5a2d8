SELECT * EXCLUDE (days) REPLACE (days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt)
FROM (
    SELECT *,
           [
               if(n BETWEEN 10000000 AND 99999999, try_strptime(n::VARCHAR, '%Y%m%d')::DATE, NULL)
               FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]
           ] AS days
    FROM crm_sales_details
)
