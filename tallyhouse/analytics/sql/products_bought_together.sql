WITH baskets AS (
    SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
entries AS (SELECT *, count(*) OVER (PARTITION BY product) AS holding FROM baskets)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.holding AS orders_a, b.holding AS orders_b,
       pair_orders * (SELECT count(DISTINCT sls_ord_num) FROM baskets) / (orders_a * orders_b) AS lift
FROM entries a
JOIN entries b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
