SELECT prd_id, prd_key, cat_id AS category_id, * EXCLUDE (prd_id, prd_key, cat_id, product_number)
FROM split_composite_key
ANTI JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
WHERE prd_key IS NOT NULL
