SELECT ts, count(*) AS plays
FROM {{filter_plays}}
WHERE ts IS NOT NULL
GROUP BY ALL
ORDER BY plays DESC, ts
LIMIT 5
