WITH cells AS {{ruled_cells}}
SELECT table_name, column_name, 'not_null' AS rule, count(*) AS checked_rows,
       count(*) - count(text) AS violations
FROM cells
WHERE required
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'width', count(*), count(*) FILTER (length(text) > width)
FROM cells
WHERE width IS NOT NULL
GROUP BY ALL
