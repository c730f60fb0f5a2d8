SELECT DISTINCT ON (cst_id) * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
)
FROM crm_cust_info_next raw
WHERE cst_id IS NOT NULL
ORDER BY raw.cst_create_date DESC NULLS LAST, raw.cst_key DESC NULLS LAST,
         raw.cst_firstname DESC NULLS LAST, raw.cst_lastname DESC NULLS LAST,
         raw.cst_marital_status DESC NULLS LAST, raw.cst_gndr DESC NULLS LAST
