WITH all_events AS (
    SELECT * EXCLUDE (file_date) FROM staging_events UNION ALL SELECT * FROM {{load_event_log}}
), all_songs AS {{insert_select}}
SELECT * FROM (
    WITH staging_events AS (FROM all_events), staging_songs AS (FROM all_songs)
    SELECT 'top_songs_by_gender' AS report, gender, song, play_count FROM {{top_songs_by_gender}}
    UNION ALL SELECT 'top_songs', NULL, song, play_count FROM {{top_songs}}
)
