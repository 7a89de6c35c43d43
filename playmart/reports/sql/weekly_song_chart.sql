WITH charts AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id))::INTEGER
               AS place,
           song_id, count(*) AS plays
    FROM {{facts}}
    WHERE start_time IS NOT NULL AND song_id IS NOT NULL
    GROUP BY week_start, song_id
    QUALIFY place <= 20
)
SELECT *,
       (SELECT p.place FROM charts p
        WHERE p.song_id = c.song_id AND p.week_start = c.week_start - 7) AS previous_place,
       (SELECT count(*) FROM charts p
        WHERE p.song_id = c.song_id AND p.week_start <= c.week_start)::INTEGER AS weeks_on_chart
FROM charts c
