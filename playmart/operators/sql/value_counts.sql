SELECT useragent, count(*) AS row_count FROM staging_events WHERE useragent IS NOT NULL GROUP BY ALL
