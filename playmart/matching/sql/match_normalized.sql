WITH forms AS (
    SELECT text, regexp_replace(trim(lower(nfc_normalize(text)), ' '), ' +', ' ', 'g') AS form
    FROM (SELECT unnest([artist, song]) AS text FROM staging_events
          UNION SELECT unnest([artist_name, title]) FROM staging_songs)
), played AS (
    SELECT artist, song, plays, a.form AS artist_form, s.form AS song_form
    FROM {{unmatched_plays}} JOIN forms a ON a.text = artist JOIN forms s ON s.text = song
), listed AS (
    SELECT song_id, a.form AS artist_form, s.form AS song_form
    FROM staging_songs JOIN forms a ON a.text = artist_name JOIN forms s ON s.text = title
    WHERE song_id IS NOT NULL
)
SELECT artist, song, min(song_id) AS song_id, count(DISTINCT song_id) AS candidates, plays
FROM played JOIN listed USING (artist_form, song_form)
GROUP BY ALL
