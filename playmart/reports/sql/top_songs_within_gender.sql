SELECT gender,
       (row_number() OVER (PARTITION BY gender ORDER BY count(*) DESC, song_id))::INTEGER AS place,
       song_id, count(*) AS plays
FROM {{export_wide_songplays}}
WHERE user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY gender, song_id
QUALIFY place <= 10
