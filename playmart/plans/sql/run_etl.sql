WITH staging_events AS {{load_event_log}}, staging_songs AS {{load_song_catalog}}
SELECT * FROM {{table_sizes}}
