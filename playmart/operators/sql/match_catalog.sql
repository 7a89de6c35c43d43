WITH listings AS (
    SELECT artist_name AS artist, title AS song, song_id, artist_id FROM staging_songs GROUP BY ALL
)
SELECT ts AS start_time, userid AS user_id, level, song_id, artist_id, session_id, location,
       useragent AS user_agent
FROM {{filter_plays}} JOIN listings USING (artist, song)
