SELECT userid, count(*) AS plays
FROM {{filter_plays}}
WHERE userid IS NOT NULL
GROUP BY ALL
ORDER BY plays DESC, userid
LIMIT 10
