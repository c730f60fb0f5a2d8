SELECT prd_id, prd_key, product_number, * EXCLUDE (prd_id, prd_key, cat_id, product_number)
FROM split_composite_key
ANTI JOIN crm_sales_details ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
WHERE prd_key IS NOT NULL
