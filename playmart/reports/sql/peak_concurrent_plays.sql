WITH spans AS (
    SELECT DISTINCT userid, session_id, ts, length, ts + to_seconds(floor(length)) AS ends
    FROM {{filter_plays}}
    WHERE ts IS NOT NULL AND length BETWEEN 1 AND 86400 AND isfinite(length)
), loads AS (
    SELECT instant, starts, count(*) AS running
    FROM (SELECT ts AS instant, count(*) AS starts FROM spans GROUP BY ALL)
    JOIN spans ON ts <= instant AND instant < ends
    GROUP BY ALL
)
SELECT instant::DATE AS play_date, sum(starts)::BIGINT AS plays, max(running) AS peak,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM loads
GROUP BY ALL
