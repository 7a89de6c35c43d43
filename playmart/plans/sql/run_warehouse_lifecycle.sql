WITH loaded_events AS {{load_event_log}}, staging_songs AS {{load_song_catalog}},
open_events AS (
    SELECT * FROM loaded_events e
    WHERE NOT EXISTS (FROM loaded_events c WHERE c.userid = e.userid AND c.page = 'CloseAccount')
), loaded AS (
    WITH staging_events AS (FROM loaded_events) FROM {{published_table_sizes}}
), erased AS (
    WITH staging_events AS (FROM open_events) FROM {{published_table_sizes}}
)
SELECT step::INTEGER AS step, table_name, if(step = 6, 0, row_count) AS row_count
FROM loaded, unnest([1, 2, 3, 4, 6]) AS steps(step)
WHERE step IN (3, 4) OR NOT suffix(table_name, 'ed_songplays')
UNION ALL SELECT 5, * FROM erased
