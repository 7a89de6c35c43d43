SELECT ts, userid, artist, song, artist_id, multiplicity, song_id FROM {{resolved_plays}}
