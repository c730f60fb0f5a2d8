SELECT feed AS table_name,
       count(line_id) - count(reason) AS row_count,
       count(reason) AS rejected_count,
       coalesce(sum(len(field_values) - list_count(field_values)) FILTER (reason IS NULL), 0)::BIGINT
           AS null_count
FROM (SELECT DISTINCT feed FROM feed_columns)
LEFT JOIN checked_feed_lines USING (feed)
GROUP BY feed
