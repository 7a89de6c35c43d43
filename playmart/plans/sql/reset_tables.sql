SELECT table_name, row_count AS rows_before,
       CASE WHEN table_name LIKE 'staging%' THEN row_count ELSE 0 END AS rows_after
FROM {{table_sizes}}
