WITH staged AS {{build_songs}}, delivered AS (
    SELECT song_id, title, artist_id, year, duration FROM {{load_song_catalog}} GROUP BY ALL
), counts AS (
    SELECT song_id, count(*) FILTER (side = 'staged') AS staged_versions,
           count(*) FILTER (side = 'delivered') AS delivered_versions,
           count(*) FILTER (side = 'new') AS new_versions
    FROM (SELECT 'staged' AS side, song_id FROM staged
          UNION ALL SELECT 'delivered', song_id FROM delivered
          UNION ALL SELECT 'new', song_id FROM (FROM delivered EXCEPT FROM staged))
    WHERE song_id IS NOT NULL
    GROUP BY ALL
)
SELECT song_id,
       CASE WHEN staged_versions = 0 THEN 'new' WHEN delivered_versions = 0 THEN 'not_sent'
            WHEN new_versions > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       staged_versions, delivered_versions, new_versions
FROM counts
