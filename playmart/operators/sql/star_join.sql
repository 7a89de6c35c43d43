SELECT f.*, u.first_name, u.last_name, u.gender, s.title, s.year, s.duration
FROM {{facts}} f
JOIN {{build_users}} u USING (user_id)
LEFT JOIN {{build_songs}} s USING (song_id)
