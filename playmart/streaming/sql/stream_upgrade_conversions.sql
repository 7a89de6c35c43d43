SELECT v.userid AS user_id, v.ts AS viewed_at, min(c.ts) AS confirmed_at
FROM staging_events v
LEFT JOIN (SELECT * FROM staging_events WHERE page = 'ConfirmUpgrade') c
    ON c.userid = v.userid AND c.ts BETWEEN v.ts AND v.ts + INTERVAL 30 MINUTES
WHERE v.page = 'Upgrade' AND v.userid IS NOT NULL AND v.ts IS NOT NULL
GROUP BY ALL
