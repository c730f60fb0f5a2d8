WITH shares AS (
    SELECT *,
           (20000 * abs(total_revenue::HUGEINT) + abs(overall)) // nullif(2 * abs(overall), 0) AS points
    FROM (SELECT *, sum(total_revenue) OVER () AS overall FROM revenue_by_category)
)
SELECT category,
       total_revenue AS totalsales,
       if(points > 0 AND sign(total_revenue) <> sign(overall), '-', '')
           || format('{:,}.{:02d}%', (points // 100)::BIGINT, (points % 100)::BIGINT)
           AS percentage_of_totalsales
FROM shares
