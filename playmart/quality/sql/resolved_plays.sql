-- The two plain left joins, with their rows counted per play, artist id and song id.
SELECT p.*, a.artist_id, s.song_id, count(*) AS multiplicity
FROM (SELECT *, row_number() OVER () AS play_no FROM {{filter_plays}}) p
LEFT JOIN staging_songs a ON p.artist IS NOT DISTINCT FROM a.artist_name
LEFT JOIN staging_songs s
    ON a.artist_id IS NOT DISTINCT FROM s.artist_id AND p.song IS NOT DISTINCT FROM s.title
GROUP BY ALL
