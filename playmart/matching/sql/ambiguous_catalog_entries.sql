SELECT artist_name, title, count(DISTINCT song_id) AS song_ids,
       min(song_id) AS first_song_id, max(song_id) AS last_song_id,
       (SELECT count(*) FROM {{filter_plays}} WHERE artist = artist_name AND song = title) AS plays
FROM staging_songs
WHERE artist_name IS NOT NULL AND title IS NOT NULL
GROUP BY artist_name, title
HAVING song_ids > 1
