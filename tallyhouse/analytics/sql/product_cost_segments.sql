SELECT cost_range, count(*) AS total_products
FROM dim_products
ASOF JOIN (
    VALUES (-2147483648, 'Below 100'), (100, '100-500'), (501, '500-1000'), (1001, 'above 1000')
) AS ranges (lowest, cost_range) ON cost >= lowest
GROUP BY ALL
