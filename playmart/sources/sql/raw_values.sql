-- One row per object and staging column, with the value's text and whether it converts.
WITH targets AS (
    SELECT 'log' AS source, column_no, column_name, data_type, json_path[4:-3] AS json_key
    FROM {{staging_columns}} JOIN log_paths USING (column_no)
    WHERE table_name = 'staging_events'
    UNION ALL
    SELECT 'catalog', column_no, column_name, data_type, column_name
    FROM {{staging_columns}}
    WHERE table_name = 'staging_songs'
), texts AS (
    SELECT source, file_path, line_no, column_no, column_name, data_type,
           json_extract_string(record, '/' || json_key) AS text,
           nullif(trim(text, ' '), '') AS digits
    FROM {{raw_records}} JOIN targets USING (source)
    WHERE record IS NOT NULL
)
SELECT *, coalesce(CASE
    WHEN data_type = 'string' OR digits IS NULL THEN true
    WHEN data_type = 'double'
        THEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(digits AS DOUBLE))
    WHEN NOT regexp_full_match(digits, '[+-]?\d+') THEN false
    WHEN data_type = 'int' THEN try_cast(digits AS INTEGER) IS NOT NULL
    WHEN data_type = 'bigint' THEN try_cast(digits AS BIGINT) IS NOT NULL
    ELSE try_cast(digits AS BIGINT)
         BETWEEN epoch_ms(TIMESTAMP '0001-01-01') AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
    END, false) AS converts
FROM texts
