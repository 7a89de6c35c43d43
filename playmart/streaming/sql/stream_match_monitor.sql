SELECT time_bucket(INTERVAL 6 HOURS, ts) - to_hours(hours_back) AS window_start, count(*) AS plays,
       count(*) FILTER (NOT listed) AS unmatched, unmatched / plays AS unmatched_share
FROM (SELECT ts, unnest([0, 6, 12, 18]) AS hours_back,
             EXISTS (FROM staging_songs WHERE artist_name = artist AND title = song) AS listed
      FROM {{filter_plays}}
      WHERE ts IS NOT NULL)
GROUP BY window_start
