SELECT table_name, column_name, count(text) AS non_null, count(DISTINCT text) AS distinct_values
FROM {{staging_cells}}
GROUP BY ALL
