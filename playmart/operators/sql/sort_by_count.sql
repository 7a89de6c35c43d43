SELECT location, count(*) AS plays
FROM {{filter_plays}}
WHERE location IS NOT NULL
GROUP BY ALL
ORDER BY plays DESC, location
