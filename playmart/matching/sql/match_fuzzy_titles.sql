-- DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to ASCII.
WITH pairs AS (
    SELECT artist, song, title, song_id, plays,
           array_to_string(list_distinct(string_split(song || title, '')), '') AS alphabet,
           array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS ascii
    FROM {{unmatched_plays}} JOIN staging_songs ON artist = artist_name
    WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
)
SELECT artist, song, title, song_id,
       levenshtein(translate(song, alphabet, ascii), translate(title, alphabet, ascii))::INTEGER
           AS distance,
       plays
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, title, song_id) = 1
