SELECT ts, userid, level, song_id, artist_id, session_id, location, useragent, multiplicity
FROM {{resolved_plays}}
