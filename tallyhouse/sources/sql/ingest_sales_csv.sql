SELECT * EXCLUDE (file_name)
FROM accepted_sales_lines
