SELECT table_name, ts::DATE AS event_date, count(*) AS row_count, count(DISTINCT userid) AS listeners,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT 'staging_events' AS table_name, ts, userid FROM staging_events
      UNION ALL SELECT 'songplays', start_time, user_id FROM {{facts}})
GROUP BY ALL
