SELECT DISTINCT userid, ts::DATE AS day
FROM {{filter_plays}}
WHERE userid IS NOT NULL AND ts IS NOT NULL
