WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS songs
    FROM {{listener_songs}}
    QUALIFY songs >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
       count(*) / (a.songs + b.songs - count(*)) AS similarity
FROM links a JOIN links b USING (song_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.songs, b.songs
HAVING similarity >= 0.5
