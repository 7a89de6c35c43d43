SELECT userid AS user_id, max(ts) < any_value(cutoff) AS churned
FROM (SELECT *, max(file_date) OVER () - 27 AS cutoff FROM staging_events)
WHERE page = 'NextSong' AND userid IS NOT NULL
GROUP BY userid
HAVING min(ts) < any_value(cutoff)
