SELECT *, count(*) AS transitions
FROM (SELECT artist, song, lead(artist) OVER heard AS next_artist,
             lead(song) OVER heard AS next_song
      FROM {{session_plays}}
      WINDOW heard AS (PARTITION BY userid, session_id ORDER BY ts, artist, song))
WHERE artist <> next_artist OR song <> next_song
GROUP BY ALL
