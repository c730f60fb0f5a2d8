WITH lines AS (
    SELECT *, row_number() OVER () AS line FROM silver_sales WHERE sls_order_dt IS NOT NULL
),
costed AS (
    SELECT DISTINCT ON (line) *, sls_quantity::BIGINT * prd_cost AS line_cost
    FROM lines
    LEFT JOIN silver_products
        ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
        AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE '9999-12-31')
    ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC, cat_id DESC
)
SELECT year(sls_order_dt)::INT AS order_year,
       upper(cat_id) AS category_id,
       count(*) AS line_count,
       sum(sls_sales)::BIGINT AS total_sales,
       sum(line_cost)::BIGINT AS total_cost,
       sum(sls_sales - line_cost)::BIGINT AS total_margin
FROM costed
GROUP BY ALL
