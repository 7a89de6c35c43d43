WITH songs AS (
    SELECT max(year) FILTER (year > 0) // 10 * 10 AS decade,
           (SELECT count(*) FROM {{facts}} f WHERE f.song_id = s.song_id) AS song_plays
    FROM staging_songs s
    WHERE song_id IS NOT NULL
    GROUP BY song_id
)
SELECT decade, count(*) AS songs, count(*) FILTER (song_plays > 0) AS played_songs,
       sum(song_plays)::BIGINT AS plays, played_songs / count(*) AS played_share
FROM songs
GROUP BY decade
