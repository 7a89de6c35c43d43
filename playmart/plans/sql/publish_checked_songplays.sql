SELECT *, CASE
           WHEN start_time IS NULL THEN 'start_time'
           WHEN user_id IS NULL THEN 'user_id'
           WHEN level IS NULL OR length(level) > 5 THEN 'level'
           WHEN length(song_id) > 25 THEN 'song_id'
           WHEN length(artist_id) > 25 THEN 'artist_id'
           WHEN session_id IS NULL THEN 'session_id'
           WHEN location IS NULL OR length(location) > 50 THEN 'location'
           WHEN user_agent IS NULL OR length(user_agent) > 255 THEN 'user_agent'
       END AS broken_column,
       broken_column IS NULL AS published
FROM {{facts}}
