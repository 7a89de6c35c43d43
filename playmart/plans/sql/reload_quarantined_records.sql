-- The result equals loading the files with each repaired line in the place of its bad one.
WITH offers AS (
    FROM repaired_lines SEMI JOIN {{quarantine_bad_records}} USING (source, file_path, line_no)
), good AS (
    WITH alone AS (SELECT source, repair_id || '.json' AS file_path, 2 AS line_no, line FROM offers),
    log_lines AS (SELECT * EXCLUDE (source) FROM alone WHERE source = 'log'),
    song_lines AS (SELECT * EXCLUDE (source) FROM alone WHERE source = 'catalog')
    SELECT file_path[:-6]::BIGINT AS repair_id FROM {{converted_records}} WHERE failed_column IS NULL
), repairs AS (
    SELECT source, file_path, line_no, arg_min(line, repair_id) AS repaired
    FROM offers JOIN good USING (repair_id) GROUP BY ALL
), mended AS (
    SELECT source, file_path, line_no, coalesce(repaired, line) AS line
    FROM (SELECT 'log' AS source, * FROM log_lines UNION ALL SELECT 'catalog', * FROM song_lines)
    LEFT JOIN repairs USING (source, file_path, line_no)
), afterwards AS (
    WITH log_lines AS (SELECT * EXCLUDE (source) FROM mended WHERE source = 'log'),
    song_lines AS (SELECT * EXCLUDE (source) FROM mended WHERE source = 'catalog')
    FROM {{loaded_table_sizes}}
)
SELECT table_name, a.row_count AS rows_before, b.row_count AS rows_after, b.key_count
FROM {{loaded_table_sizes}} a JOIN afterwards b USING (table_name)
