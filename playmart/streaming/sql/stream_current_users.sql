SELECT userid AS user_id,
       first(level ORDER BY ts DESC, level DESC) FILTER (level IS NOT NULL) AS level,
       min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays
FROM staging_events
WHERE userid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid
