SELECT file_path,
       v['artist_id'] AS artist_id, v['artist_latitude']::DOUBLE AS artist_latitude,
       v['artist_location'] AS artist_location, v['artist_longitude']::DOUBLE AS artist_longitude,
       v['artist_name'] AS artist_name, v['duration']::DOUBLE AS duration,
       v['num_songs']::INTEGER AS num_songs, v['song_id'] AS song_id, v['title'] AS title,
       v['year']::INTEGER AS year
FROM {{converted_records}}
WHERE source = 'catalog' AND failed_column IS NULL
