WITH links AS (
    SELECT user_id, session_id, song_id, count(*) OVER (PARTITION BY song_id) AS own_sessions
    FROM {{facts}}
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND song_id IS NOT NULL
    GROUP BY user_id, session_id, song_id
)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS sessions,
       a.own_sessions AS sessions_a, b.own_sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM links)
           / (a.own_sessions * b.own_sessions) AS lift
FROM links a JOIN links b USING (user_id, session_id)
WHERE a.song_id < b.song_id
GROUP BY a.song_id, b.song_id, a.own_sessions, b.own_sessions
HAVING count(*) >= 5
