WITH kept AS (
    SELECT * FROM staging_events e
    WHERE NOT EXISTS (FROM staging_events c WHERE c.userid = e.userid AND c.page = 'CloseAccount')
), afterwards AS (
    WITH staging_events AS (SELECT * FROM kept) SELECT * FROM {{table_sizes}}
)
SELECT table_name, a.row_count AS rows_before, b.row_count AS rows_after
FROM {{table_sizes}} a JOIN afterwards b USING (table_name)
WHERE table_name IN ('staging_events', 'songplays', 'users', 'time')
