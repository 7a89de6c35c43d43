WITH plays AS (
    SELECT location, ts::DATE AS day, cutoff
    FROM (SELECT *, max(file_date) OVER () - 6 AS cutoff FROM staging_events)
    WHERE page = 'NextSong' AND ts IS NOT NULL AND location IS NOT NULL
)
SELECT location, cutoff + ahead::INTEGER AS play_date,
       count(*) FILTER (day - cutoff = ahead) AS actual
FROM plays, range(7) AS week(ahead)
GROUP BY location, cutoff, ahead
HAVING min(day) < cutoff
