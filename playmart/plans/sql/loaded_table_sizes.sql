-- The seven tables and the quarantine that the line tables in scope give.
FROM {{run_etl}}
UNION ALL SELECT 'quarantine', count(*), count(DISTINCT (source, file_path)) FROM {{quarantine_bad_records}}
