-- Every non-blank line of a '.json' file; `record` is null unless it is one JSON object.
SELECT source, file_path, line_no, line,
       CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
FROM (SELECT * REPLACE (if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line) AS line)
      FROM (SELECT 'log' AS source, * FROM log_lines
            UNION ALL SELECT 'catalog', * FROM song_lines))
WHERE suffix(file_path, '.json') AND trim(line, ' ') <> ''
