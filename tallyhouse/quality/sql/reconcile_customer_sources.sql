WITH numbers AS (
    SELECT 'crm' AS source, cst_key AS number FROM silver_customers
    UNION ALL
    SELECT 'demographics', cid FROM silver_demographics
    UNION ALL
    SELECT 'locations', cid FROM silver_locations
)
SELECT upper(rtrim(number, ' ')) AS customer_number,
       count(*) FILTER (source = 'crm') AS crm_rows,
       count(*) FILTER (source = 'demographics') AS demographic_rows,
       count(*) FILTER (source = 'locations') AS location_rows
FROM numbers
GROUP BY customer_number
HAVING count(DISTINCT source) < 3 OR customer_number IS NULL
