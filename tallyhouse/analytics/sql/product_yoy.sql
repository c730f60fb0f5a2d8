WITH years (order_year, product_name, current_sales) AS (
    SELECT year(order_date)::INT, product_name, sum(sales_amount)::BIGINT FROM dated_sales GROUP BY ALL
),
compared AS (
    SELECT this.*,
           (sum(other.current_sales) // count(other.current_sales))::BIGINT AS avg_sales,
           arg_max_null(other.current_sales, other.order_year) FILTER (other.order_year < this.order_year)
               AS previous_year_sales
    FROM years this
    JOIN years other ON other.product_name IS NOT DISTINCT FROM this.product_name
    GROUP BY ALL
)
SELECT * EXCLUDE (previous_year_sales),
       current_sales - avg_sales AS diff_avg,
       coalesce(MAP {1: 'above avg', -1: 'below avg'}[sign(diff_avg)], 'avgPrice') AS avg_change,
       previous_year_sales,
       current_sales - previous_year_sales AS diff_py_year_sales,
       coalesce(MAP {1: 'increasing', -1: 'decreasing'}[sign(diff_py_year_sales)], 'No change')
           AS year_sale_change
FROM compared
