WITH body AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') AS content, string_split(content, ',') AS fields
    FROM feed_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY feed, file_name)
),
cells AS (
    SELECT *,
           fields[place] AS field,
           CASE
               WHEN field = '' OR kind = 'text' THEN true
               WHEN kind LIKE '%int' AND NOT regexp_full_match(field, '[+-]?[0-9]+') THEN false
               WHEN kind = 'int' THEN try_cast(field AS INT) IS NOT NULL
               WHEN kind = 'bigint' THEN try_cast(field AS BIGINT) IS NOT NULL
               WHEN NOT regexp_matches(field, '^[0-9]{4}-') OR field LIKE '0000%' THEN false
               WHEN strftime(try_strptime(field, '%Y-%m-%d'), '%Y-%m-%d') = field THEN true
               WHEN strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = field
                   THEN kind = 'timestamp'
               ELSE false
           END AS fits
    FROM body
    JOIN feed_columns USING (feed)
    WHERE trim(content, ' ') <> ''
)
SELECT line_id, feed, file_name, line_no, line_text,
       [nullif(text, '') FOR text IN fields] AS field_values,
       CASE WHEN len(fields) <> width THEN 'field_count' WHEN NOT bool_and(fits) THEN 'bad_value' END
           AS reason,
       arg_min(name, place) FILTER (NOT fits AND len(fields) = width) AS bad_column
FROM cells
GROUP BY line_id, feed, file_name, line_no, line_text, fields, width
