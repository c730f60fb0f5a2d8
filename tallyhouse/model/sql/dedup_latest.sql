SELECT * EXCLUDE (flag_last)
FROM rank_duplicates
WHERE cst_id IS NOT NULL AND flag_last = 1
