SELECT table_name, a.row_count AS rows_after_first,
       b.row_count + CASE WHEN table_name LIKE 'staging%' THEN 0 ELSE a.row_count END
           AS rows_after_second
FROM {{table_sizes}} a JOIN {{run_etl_merge}} b USING (table_name)
