WITH stored AS (
    SELECT * EXCLUDE (file_date) FROM staging_events UNION ALL SELECT * FROM {{load_event_log}}
), mapped AS (
    SELECT json_path[4:-3] AS json_key, false AS added, present
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stored) ON COLUMNS(*) INTO NAME column_name VALUE present)
    JOIN {{staging_columns}} USING (column_name) JOIN log_paths USING (column_no)
    WHERE table_name = 'staging_events'
), sent AS (
    SELECT record, unnest(json_keys(record)) AS json_key
    FROM {{raw_records}} JOIN {{converted_records}} USING (source, file_path, line_no)
    WHERE source = 'log' AND failed_column IS NULL
)
SELECT json_key, added, (SELECT count(*) FROM stored) AS total_rows, present
FROM (FROM mapped
      UNION ALL SELECT json_key, true, count(json_extract_string(record, '/' || json_key))
      FROM sent ANTI JOIN mapped USING (json_key) GROUP BY json_key)
