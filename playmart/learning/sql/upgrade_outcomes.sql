SELECT userid AS user_id, count(*) FILTER (ts >= cutoff AND page = 'ConfirmUpgrade') > 0 AS upgraded
FROM (SELECT *, max(file_date) OVER () - 27 AS cutoff FROM staging_events)
WHERE userid IS NOT NULL
GROUP BY userid
HAVING first(level ORDER BY ts DESC, level DESC) FILTER (ts < cutoff AND level IS NOT NULL) = 'free'
