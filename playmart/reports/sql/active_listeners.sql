WITH days AS {{listening_days}}
SELECT play_date,
       count(DISTINCT userid) FILTER (day = play_date) AS daily,
       count(DISTINCT userid) FILTER (day > play_date - 7) AS weekly,
       count(DISTINCT userid) AS monthly, daily / monthly AS stickiness
FROM (SELECT DISTINCT day AS play_date FROM days)
JOIN days ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
