WITH proposed AS (
    SELECT *,
           sls_quantity * abs(sls_price::BIGINT) AS expected,
           if(sls_sales > 0 AND (expected IS NULL OR expected = sls_sales), sls_sales, expected) AS amount,
           if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS price
    FROM parse_int_dates
)
SELECT * EXCLUDE (expected, amount, price) REPLACE (amount AS sls_sales, price AS sls_price),
       amount IS DISTINCT FROM proposed.sls_sales OR price IS DISTINCT FROM proposed.sls_price AS repaired
FROM proposed
