WITH all_events AS (
    SELECT * EXCLUDE (file_date) FROM staging_events UNION ALL SELECT * FROM {{load_event_log}}
), all_songs AS {{insert_select}}
SELECT * FROM (
    WITH staging_events AS (SELECT * FROM all_events), staging_songs AS (SELECT * FROM all_songs)
    SELECT * FROM {{table_sizes}}
)
