SELECT row_key, count(*) AS copies
FROM {{row_key}}
GROUP BY ALL
ORDER BY copies DESC, row_key
LIMIT 10
