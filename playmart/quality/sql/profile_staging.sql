SELECT table_name, column_name, column_no, data_type, count(*) AS total_rows,
       count(*) FILTER (text IS NULL OR (data_type = 'double' AND text LIKE '%nan')) AS missing,
       total_rows - missing AS present,
       (max(length(text)) FILTER (data_type = 'string'))::INTEGER AS max_length
FROM {{staging_cells}}
GROUP BY table_name, column_name, column_no, data_type
