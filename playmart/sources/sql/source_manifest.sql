SELECT source, file_path, sum(strlen(line) + 1)::BIGINT AS size_bytes
FROM (SELECT 'log' AS source, * FROM log_lines
      UNION ALL SELECT 'catalog', * FROM song_lines)
WHERE suffix(file_path, '.json')
GROUP BY ALL
