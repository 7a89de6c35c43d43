SELECT DISTINCT ts, hour(ts)::INTEGER AS hour, day(ts)::INTEGER AS day, week(ts)::INTEGER AS week,
       month(ts)::INTEGER AS month, year(ts)::INTEGER AS year, dayofweek(ts)::INTEGER AS weekday
FROM {{filter_plays}}
