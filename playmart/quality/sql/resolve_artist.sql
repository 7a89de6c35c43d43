SELECT ts, userid, artist, song, artist_id, count(*) AS multiplicity
FROM (SELECT *, row_number() OVER () AS play_no FROM {{filter_plays}})
LEFT JOIN staging_songs ON artist IS NOT DISTINCT FROM artist_name
GROUP BY play_no, ts, userid, artist, song, artist_id
