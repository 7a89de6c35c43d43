WITH counted AS (
    SELECT table_name, column_name, text, count(*) AS holders FROM {{star_cells}} GROUP BY ALL
), primary_keys AS (
    SELECT * FROM counted
    WHERE table_name || '.' || column_name IN (
        'songplays.songplay_id', 'users.user_id', 'songs.song_id', 'artists.artist_id',
        'time.start_time')
), judged AS (
    SELECT *, 'primary_key' AS rule, holders > 1 AS broken FROM primary_keys
    UNION ALL
    SELECT *, 'foreign_key',
           NOT EXISTS (FROM primary_keys k WHERE k.column_name = c.column_name AND k.text = c.text)
    FROM counted c
    WHERE table_name = 'songplays'
          AND column_name IN ('start_time', 'user_id', 'song_id', 'artist_id')
)
SELECT table_name, column_name, rule, count(text) FILTER (broken) AS bad_values,
       coalesce(sum(holders) FILTER (broken AND text IS NOT NULL), 0)::BIGINT AS bad_rows,
       coalesce(sum(holders) FILTER (text IS NULL), 0)::BIGINT AS null_rows
FROM judged
GROUP BY ALL
