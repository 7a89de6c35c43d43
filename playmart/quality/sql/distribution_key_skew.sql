WITH counted AS (
    SELECT table_name, column_name, text, count(*) AS holders
    FROM (SELECT * FROM {{staging_cells}} UNION ALL BY NAME SELECT * FROM {{star_cells}})
    WHERE table_name || '.' || column_name IN (
        'staging_events.ts', 'staging_events.userid', 'staging_events.song',
        'staging_songs.artist_id', 'staging_songs.title', 'songplays.song_id', 'songplays.user_id')
    GROUP BY ALL
)
SELECT table_name, column_name, sum(holders)::BIGINT AS total_rows,
       coalesce(sum(holders) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
       count(text) AS distinct_values,
       coalesce(max(holders) FILTER (text IS NOT NULL), 0) AS top_rows,
       top_rows / total_rows AS top_share
FROM counted
GROUP BY table_name, column_name
