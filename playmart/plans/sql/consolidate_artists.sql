WITH names AS (
    SELECT artist_id, artist_name AS name FROM staging_songs
    WHERE artist_name <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1
), locations AS (
    SELECT artist_id, artist_location AS location FROM staging_songs
    WHERE artist_location <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, location) = 1
), homes AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude FROM staging_songs
    WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
          AND isfinite(artist_latitude + artist_longitude)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude
    ) = 1
)
SELECT artist_id, name, location, latitude, longitude, count(DISTINCT song_id) AS songs
FROM staging_songs
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN homes USING (artist_id)
WHERE artist_id IS NOT NULL
GROUP BY ALL
