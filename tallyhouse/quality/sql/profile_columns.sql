WITH gaps AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM dim_customers)
SELECT column_name, ordinal_position, data_type, null_count
FROM gaps UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
JOIN (
    VALUES ('customer_key', 1, 'bigint'), ('customer_id', 2, 'bigint'), ('customer_number', 3, 'string'),
           ('first_name', 4, 'string'), ('last_name', 5, 'string'), ('country', 6, 'string'),
           ('marital_status', 7, 'string'), ('gender', 8, 'string'), ('birth_date', 9, 'date'),
           ('create_date', 10, 'date')
) AS declared (column_name, ordinal_position, data_type) USING (column_name)
