SELECT f.*,
       (SELECT min(title) FROM staging_songs s WHERE s.song_id = f.song_id) AS title,
       (SELECT min(artist_name) FROM staging_songs s WHERE s.artist_id = f.artist_id)
           AS artist_name,
       (SELECT min(gender) FROM {{filter_plays}} p WHERE p.userid = f.user_id) AS gender,
       year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month,
       hour(start_time)::INTEGER AS hour, dayofweek(start_time)::INTEGER AS weekday
FROM {{facts}} f
