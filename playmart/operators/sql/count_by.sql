SELECT level, page, count(userid) AS user_events FROM staging_events GROUP BY ALL
