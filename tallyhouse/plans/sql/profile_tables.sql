SELECT 'bronze' AS layer, table_name, 'table' AS kind, bronze_rows AS row_count FROM load_silver
UNION ALL SELECT 'silver', table_name, 'table', row_count FROM load_silver
UNION ALL SELECT 'gold', table_name, 'table', row_count FROM publish_gold
