SELECT key_name, key_value, count(*) AS row_count
FROM (SELECT 'userid' AS key_name, userid::VARCHAR AS key_value FROM {{filter_plays}}
      UNION ALL SELECT 'song_id', song_id FROM staging_songs
      UNION ALL SELECT 'artist_id', artist_id FROM staging_songs)
WHERE key_value IS NOT NULL
GROUP BY ALL
ORDER BY row_count DESC
