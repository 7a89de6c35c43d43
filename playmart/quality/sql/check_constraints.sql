SELECT table_name, column_name, rule, violations FROM {{check_column_rules}}
UNION ALL SELECT table_name, column_name, rule, bad_rows FROM {{check_keys}}
