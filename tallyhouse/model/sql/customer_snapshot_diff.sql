WITH compared AS (
    SELECT cst_id,
           CASE WHEN a.cst_id IS NULL THEN 'inserted' WHEN b.cst_id IS NULL THEN 'deleted' END AS one_sided,
           concat_ws(
               ',',
               if(a.cst_key IS DISTINCT FROM b.cst_key, 'cst_key', NULL),
               if(a.cst_firstname IS DISTINCT FROM b.cst_firstname, 'cst_firstname', NULL),
               if(a.cst_lastname IS DISTINCT FROM b.cst_lastname, 'cst_lastname', NULL),
               if(a.cst_marital_status <> b.cst_marital_status, 'cst_marital_status', NULL),
               if(a.cst_gndr <> b.cst_gndr, 'cst_gndr', NULL),
               if(a.cst_create_date IS DISTINCT FROM b.cst_create_date, 'cst_create_date', NULL)
           ) AS differing
    FROM silver_customers a
    FULL JOIN next_silver_customers b USING (cst_id)
)
SELECT cst_id,
       coalesce(one_sided, 'updated') AS change_type,
       if(one_sided IS NULL, differing, NULL) AS changed_columns
FROM compared
WHERE one_sided IS NOT NULL OR differing <> ''
