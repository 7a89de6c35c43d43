WITH marked AS (
    SELECT userid AS user_id, ts,
           ts > lag(ts) OVER (PARTITION BY userid ORDER BY ts) + INTERVAL 30 MINUTES AS opens
    FROM {{filter_plays}}
    WHERE userid IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM marked
)
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*) AS plays
FROM numbered
GROUP BY user_id, session_no
