WITH instants AS (
    SELECT userid AS user_id, ts, max(level) AS level
    FROM staging_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM instants
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER history)::INTEGER AS version, level, ts AS valid_from,
       lead(ts) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY ts)
