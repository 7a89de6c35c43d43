WITH RECURSIVE links AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS other
    FROM staging_songs a JOIN staging_songs b USING (artist_name)
    WHERE artist_name <> '' AND b.artist_id IS NOT NULL
), reached AS (
    SELECT artist_id, artist_id AS other FROM staging_songs WHERE artist_id IS NOT NULL
    UNION
    SELECT r.artist_id, l.other FROM reached r JOIN links l ON l.artist_id = r.other
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
