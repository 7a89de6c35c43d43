-- The seven tables that the staging tables in scope give.
SELECT 'staging_events' AS table_name, count(*) AS row_count, count(DISTINCT userid) AS key_count
FROM staging_events
UNION ALL SELECT 'staging_songs', count(*), count(DISTINCT song_id) FROM staging_songs
UNION ALL SELECT 'songplays', count(*), count(*) FROM {{facts}}
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM {{build_users}}
UNION ALL SELECT 'songs', count(*), count(DISTINCT song_id) FROM {{build_songs}}
UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) FROM {{build_artists}}
UNION ALL SELECT 'time', count(*), count(start_time) FROM {{build_time}}
