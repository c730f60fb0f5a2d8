SELECT cst_gndr, gen, new_gen, count(DISTINCT cst_id) AS customer_count
FROM resolve_by_precedence
GROUP BY ALL
