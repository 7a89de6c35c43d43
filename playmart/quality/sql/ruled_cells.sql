-- Every value of the five star tables, with the rules declared for its column.
SELECT table_name, column_name, text,
       table_name || '.' || column_name NOT IN (
           'songplays.song_id', 'songplays.artist_id', 'songs.title',
           'artists.location', 'artists.latitude', 'artists.longitude') AS required,
       CASE WHEN column_name = 'gender' THEN 1
            WHEN column_name = 'level' THEN 5
            WHEN column_name IN ('song_id', 'artist_id', 'first_name', 'last_name') THEN 25
            WHEN column_name = 'location' AND table_name = 'songplays' THEN 50
            WHEN column_name IN ('user_agent', 'title', 'name', 'location') THEN 255
       END::BIGINT AS width
FROM {{star_cells}}
