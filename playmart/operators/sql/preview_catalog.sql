SELECT * EXCLUDE (file_date)
FROM staging_songs
ORDER BY song_id, COLUMNS(* EXCLUDE (file_date))
LIMIT 5
