SELECT artist_id,
       (SELECT min(artist_name) FROM staging_songs s WHERE s.artist_id = f.artist_id) AS name,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs,
       rank() OVER (ORDER BY count(*) DESC) AS play_rank,
       count(*) / sum(count(*)) OVER () AS play_share
FROM {{facts}} f
WHERE artist_id IS NOT NULL
GROUP BY artist_id
