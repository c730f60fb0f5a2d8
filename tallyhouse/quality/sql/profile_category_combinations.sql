SELECT cat, subcat, maintenance, count(*) AS row_count
FROM erp_px_cat_g1v2
GROUP BY ALL
