SELECT song_id, fact_rows, song_rows
FROM (SELECT song_id, count(*) AS fact_rows FROM {{facts}} GROUP BY ALL)
JOIN (SELECT song_id, count(*) AS song_rows FROM {{build_songs}} GROUP BY ALL) USING (song_id)
