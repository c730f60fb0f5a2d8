SELECT 'gen' AS column_name,
       gen AS raw_value,
       coalesce(
           MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))],
           'n/a'
       ) AS mapped_value
FROM erp_cust_az12
UNION
SELECT 'cntry',
       cntry,
       coalesce(
           MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(trim(cntry, ' '))],
           nullif(trim(cntry, ' '), ''),
           'n/a'
       )
FROM erp_loc_a101
