SELECT * EXCLUDE (file_date) FROM staging_events ORDER BY ts, COLUMNS(* EXCLUDE (file_date)) LIMIT 5
