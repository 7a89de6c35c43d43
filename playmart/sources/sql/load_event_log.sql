SELECT * EXCLUDE (file_path, line_no, column_name) FROM {{coerce_types}} WHERE column_name IS NULL
