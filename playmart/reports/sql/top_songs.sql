SELECT ifnull(title, '') AS song, count(user_id) AS play_count
FROM {{lookup_dimension}}
GROUP BY ALL
ORDER BY play_count DESC
