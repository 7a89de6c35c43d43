SELECT artist, song,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'missing_text'
            WHEN EXISTS (FROM staging_songs WHERE artist_name = artist) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason,
       count(*) AS plays, count(DISTINCT userid) AS listeners
FROM {{filter_plays}}
WHERE NOT EXISTS (FROM staging_songs WHERE artist_name = artist AND title = song)
GROUP BY artist, song
