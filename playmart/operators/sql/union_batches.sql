SELECT * FROM staging_events
UNION ALL BY NAME SELECT * EXCLUDE (column_name) FROM {{coerce_types}} WHERE column_name IS NULL
