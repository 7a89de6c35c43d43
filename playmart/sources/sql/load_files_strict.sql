SELECT source, file_path, count(line_no) AS records, count(reason) AS bad_records,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       CASE WHEN count(reason) = 0 THEN count(line_no) ELSE 0 END AS loaded_rows
FROM {{source_manifest}}
LEFT JOIN {{raw_records}} USING (source, file_path)
LEFT JOIN {{quarantine_bad_records}} USING (source, file_path, line_no)
GROUP BY source, file_path
