SELECT 'staged' AS batch, * FROM staging_songs
UNION ALL BY NAME SELECT 'new' AS batch, * FROM {{delivered_songs}}
