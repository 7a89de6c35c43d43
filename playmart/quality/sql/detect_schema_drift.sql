WITH records AS (
    SELECT file_path, json_keys(record) AS keys
    FROM {{raw_records}}
    WHERE source = 'log' AND record IS NOT NULL
), known AS (
    SELECT json_key, bool_or(mapped) AS mapped
    FROM (SELECT json_path[4:-3] AS json_key, true AS mapped FROM log_paths
          UNION SELECT unnest(keys), false FROM records)
    GROUP BY ALL
)
SELECT file_path, json_key, CASE WHEN mapped THEN 'absent' ELSE 'unmapped' END AS finding,
       count(*) FILTER (list_contains(keys, json_key) <> mapped) AS records,
       count(*) AS file_records
FROM records r, known
GROUP BY ALL
HAVING records > 0
