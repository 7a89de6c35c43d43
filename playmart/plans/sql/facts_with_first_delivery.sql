SELECT ts AS start_time, userid AS user_id, level, song_id, artist_id, session_id, location,
       useragent AS user_agent, min(p.file_date) AS first_file_date
FROM {{filter_plays}} p JOIN staging_songs ON artist = artist_name AND song = title
GROUP BY ALL
