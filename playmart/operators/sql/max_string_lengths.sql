SELECT column_name, max(length(text))::INTEGER AS max_length
FROM (SELECT COLUMNS(*)::VARCHAR FROM {{filter_plays}})
     UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
JOIN {{staging_columns}} USING (column_name)
WHERE data_type = 'string'
GROUP BY ALL
