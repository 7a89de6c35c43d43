SELECT ts::DATE AS play_date, count(DISTINCT play_no) AS plays,
       count(*) - count(title) AS unmatched, count(title) AS matched_pairs,
       count(DISTINCT (ts, userid, level, song_id, artist_id, session_id, location, useragent))
           FILTER (title IS NOT NULL) AS facts
FROM (SELECT *, row_number() OVER () AS play_no FROM {{filter_plays}})
LEFT JOIN staging_songs ON artist = artist_name AND song = title
GROUP BY ALL
