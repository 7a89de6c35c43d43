SELECT ts, userid, session_id, artist, song, song_id,
       CASE WHEN isfinite(length) AND isfinite(duration) THEN abs(length - duration) END
           AS gap_seconds
FROM (SELECT *, row_number() OVER () AS play_no FROM {{filter_plays}})
JOIN staging_songs ON artist = artist_name AND song = title
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY play_no ORDER BY gap_seconds NULLS LAST, song_id) = 1
