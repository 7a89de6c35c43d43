SELECT file_date, concat(song_id, '-', title, '-', artist_id, '-', year) AS row_key
FROM staging_songs
