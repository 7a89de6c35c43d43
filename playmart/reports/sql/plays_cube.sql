SELECT grouping(level, weekday, hour)::INTEGER AS rolled_up, level, weekday, hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {{export_wide_songplays}}
GROUP BY CUBE (level, weekday, hour)
HAVING plays > 0
