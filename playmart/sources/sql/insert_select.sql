SELECT * EXCLUDE (file_date) FROM staging_songs
UNION ALL SELECT * FROM {{load_song_catalog}}
