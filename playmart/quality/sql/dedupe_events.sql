SELECT * EXCLUDE (file_date), min(file_date) AS first_file_date, count(*) AS copies
FROM staging_events
GROUP BY ALL
