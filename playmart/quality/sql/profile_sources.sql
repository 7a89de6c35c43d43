WITH objects AS (
    SELECT source, record FROM {{raw_records}} WHERE record IS NOT NULL
), records AS (
    SELECT source AS frame, record FROM objects
    UNION ALL SELECT unnest(['users', 'time']), record FROM objects
              WHERE source = 'log' AND json_extract_string(record, '/page') = 'NextSong'
    UNION ALL SELECT unnest(['songs', 'artists']), record FROM objects WHERE source = 'catalog'
), fields AS (
    SELECT source AS frame, unnest(json_keys(record)) AS field FROM objects
    UNION SELECT 'users', unnest(['userId', 'firstName', 'lastName', 'gender', 'level'])
    UNION SELECT 'time', 'ts'
    UNION SELECT 'songs', unnest(['song_id', 'title', 'artist_id', 'year', 'duration'])
    UNION SELECT 'artists', unnest(['artist_id', 'artist_name', 'artist_location',
                                    'artist_latitude', 'artist_longitude'])
), cells AS (
    SELECT frame, field, record, json_extract_string(record, '/' || field) AS text,
           CASE coalesce(json_type(record, '/' || field), 'NULL')
               WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM fields LEFT JOIN records USING (frame)
)
SELECT frame, field, count(record) AS total_rows, count(record) - count(kind) AS missing,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
       (max(length(text)) FILTER (kind = 'string'))::INTEGER AS max_length
FROM cells
GROUP BY frame, field
