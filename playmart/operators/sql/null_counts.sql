SELECT column_name,
       count(*) FILTER (text IS NULL OR (data_type = 'double' AND text LIKE '%nan')) AS missing
FROM (SELECT COLUMNS(*)::VARCHAR FROM {{filter_plays}})
     UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
JOIN {{staging_columns}} USING (column_name)
GROUP BY ALL
