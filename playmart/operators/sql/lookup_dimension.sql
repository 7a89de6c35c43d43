SELECT f.*, s.title, s.year, s.duration
FROM {{facts}} f LEFT JOIN {{build_songs}} s USING (song_id)
