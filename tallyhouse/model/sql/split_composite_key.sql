SELECT *, translate(prd_key[:5], '-', '_') AS cat_id, prd_key[7:] AS product_number
FROM crm_prd_info
