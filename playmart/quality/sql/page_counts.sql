SELECT page, count(*) AS events FROM staging_events WHERE page IS NOT NULL GROUP BY ALL
