SELECT gender, ifnull(title, '') AS song, count(*) AS play_count
FROM {{star_join}}
GROUP BY ALL
ORDER BY play_count DESC
