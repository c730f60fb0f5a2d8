SELECT line_id, feed, file_name, line_no, reason, bad_column, line_text
FROM checked_feed_lines
WHERE reason IS NOT NULL
