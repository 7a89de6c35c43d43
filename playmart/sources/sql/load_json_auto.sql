SELECT * FROM {{load_song_catalog}}
