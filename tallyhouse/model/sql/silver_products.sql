SELECT prd_id,
       translate(v.prd_key[:5], '-', '_') AS cat_id,
       * EXCLUDE (prd_id) REPLACE (
           v.prd_key[7:] AS prd_key,
           coalesce(prd_cost, 0) AS prd_cost,
           coalesce(
               MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
                   [upper(trim(prd_line, ' '))],
               'n/a'
           ) AS prd_line
       )
FROM derive_validity v
