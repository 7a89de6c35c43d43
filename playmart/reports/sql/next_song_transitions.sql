SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song
                           ORDER BY transitions DESC, next_artist, next_song))::INTEGER AS place,
       next_artist, next_song, transitions,
       transitions / sum(transitions) OVER (PARTITION BY artist, song) AS share
FROM {{song_transitions}}
QUALIFY place <= 3
