SELECT date_trunc('hour', ts) AS hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, artist, song))::INTEGER
           AS place,
       artist, song, count(*) AS plays
FROM {{filter_plays}}
WHERE artist IS NOT NULL AND song IS NOT NULL AND file_date - ts::DATE <= 3
GROUP BY hour_start, artist, song
QUALIFY place <= 3
