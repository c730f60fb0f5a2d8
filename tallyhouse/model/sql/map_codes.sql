SELECT * REPLACE (
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))],
        'n/a'
    ) AS prd_line
)
FROM crm_prd_info
