SELECT artist, period, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), 'all']) AS period FROM {{filter_plays}})
WHERE artist IS NOT NULL AND userid IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
