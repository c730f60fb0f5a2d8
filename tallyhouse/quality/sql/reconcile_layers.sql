WITH in_bronze AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
           count(*) AS bronze_lines, sum(sls_sales)::BIGINT AS bronze_amount
    FROM parse_int_dates
    GROUP BY ALL
),
in_silver AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS silver_month,
           count(*) FILTER (repaired) AS repaired_lines, sum(sls_sales)::BIGINT AS silver_amount
    FROM repair_measures
    GROUP BY ALL
),
in_gold AS (
    SELECT date_trunc('month', order_date)::DATE AS gold_month,
           count(*) AS gold_lines, sum(sales_amount)::BIGINT AS gold_amount,
           count(*) FILTER (product_key IS NULL OR customer_key IS NULL) AS orphan_lines
    FROM fact_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (silver_month, gold_month)
FROM in_bronze
JOIN in_silver ON silver_month IS NOT DISTINCT FROM order_month
JOIN in_gold ON gold_month IS NOT DISTINCT FROM order_month
