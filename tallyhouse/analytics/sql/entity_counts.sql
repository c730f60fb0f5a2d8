SELECT (FROM total_products) AS total_products,
       (FROM total_customers) AS total_customers,
       (FROM ordering_customers) AS ordering_customers
