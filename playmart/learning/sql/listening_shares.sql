SELECT userid AS user_id,
       count(*) FILTER (hour(ts) BETWEEN 0 AND 5) / count(*) AS night,
       count(*) FILTER (hour(ts) BETWEEN 6 AND 11) / count(*) AS morning,
       count(*) FILTER (hour(ts) BETWEEN 12 AND 17) / count(*) AS afternoon,
       count(*) FILTER (hour(ts) BETWEEN 18 AND 23) / count(*) AS evening,
       count(*) FILTER (isodow(ts) >= 6) / count(*) AS weekend
FROM {{filter_plays}}
WHERE userid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid
