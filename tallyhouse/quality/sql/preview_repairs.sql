WITH faulty (amount, units, price) AS (
    SELECT sls_sales, sls_quantity, sls_price FROM check_measures WHERE layer = 'bronze'
)
SELECT amount::INT AS old_sls_sales,
       units AS sls_quantity,
       price::INT AS old_sls_price,
       if(amount > 0 AND (amount <> units * abs(price)) IS NOT TRUE, amount, units * abs(price)) AS sls_sales,
       if(price > 0, price, amount // nullif(units, 0)) AS sls_price
FROM faulty
