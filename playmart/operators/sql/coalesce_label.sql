SELECT coalesce(song, '') AS song, count(*) AS plays FROM {{filter_plays}} GROUP BY 1
