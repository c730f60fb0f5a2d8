SELECT cid,
       if(bdate <= DATE '2024-01-01', bdate, NULL) AS bdate,
       coalesce(
           MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))],
           'n/a'
       ) AS gen
FROM strip_prefix
