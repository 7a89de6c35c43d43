SELECT *
FROM (SELECT DISTINCT userid, session_id, ts, artist, song FROM {{filter_plays}})
WHERE COLUMNS(*) IS NOT NULL
