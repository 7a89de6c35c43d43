SELECT ts::DATE AS play_date, artist, song, count(*) AS plays, count(file_path) AS added_plays
FROM {{union_batches}}
WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY ALL
