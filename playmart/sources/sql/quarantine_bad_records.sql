SELECT source, file_path, line_no,
       CASE WHEN record IS NULL THEN 'malformed' ELSE 'bad_value' END AS reason,
       failed_column AS column_name, line
FROM {{raw_records}} LEFT JOIN {{converted_records}} USING (source, file_path, line_no)
WHERE record IS NULL OR failed_column IS NOT NULL
