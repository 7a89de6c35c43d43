SELECT user_id, song_id, count(*) AS plays
FROM {{facts}}
WHERE user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY ALL
