SELECT file_date, count(*) AS events,
       count(*) FILTER (file_date = ts::DATE) AS on_time,
       count(*) FILTER (file_date > ts::DATE) AS late,
       count(*) FILTER (file_date < ts::DATE) AS early,
       count(*) - count(ts) AS undated,
       max(file_date - ts::DATE)::INTEGER AS max_lag_days,
       count(DISTINCT ts::DATE) AS dates_touched
FROM staging_events
GROUP BY ALL
