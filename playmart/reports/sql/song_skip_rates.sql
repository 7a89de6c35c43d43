WITH heard AS {{session_plays}}, timed AS (
    SELECT *, (SELECT min(n.ts) FROM heard n
               WHERE n.userid = p.userid AND n.session_id = p.session_id AND n.ts > p.ts) AS next_ts
    FROM heard p
)
SELECT artist, song, count(*) AS plays, count(next_ts) AS followed,
       count(*) FILTER (next_ts < ts + INTERVAL 30 SECONDS) AS skipped,
       skipped / nullif(followed, 0) AS skip_rate
FROM timed
GROUP BY artist, song
