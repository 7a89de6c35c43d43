SELECT song_id, title, artist_id, year, duration,
       min(file_date) OVER (PARTITION BY song_id) AS first_seen, file_date AS last_seen
FROM staging_songs
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY song_id
    ORDER BY file_date DESC, title DESC, artist_id DESC, year DESC, duration DESC
) = 1
