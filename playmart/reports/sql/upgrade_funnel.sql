WITH entered AS (
    SELECT userid, min(ts) AS entered_at
    FROM {{filter_plays}}
    WHERE level = 'free' AND userid IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), viewed AS (
    SELECT *, (SELECT min(ts) FROM staging_events e
               WHERE e.userid = u.userid AND ts > entered_at AND page = 'Upgrade') AS viewed_at
    FROM entered u
), confirmed AS (
    SELECT *, (SELECT min(ts) FROM staging_events e
               WHERE e.userid = u.userid AND ts > viewed_at AND page = 'ConfirmUpgrade')
              AS confirmed_at
    FROM viewed u
), paid AS (
    SELECT *, (SELECT min(ts) FROM {{filter_plays}} e
               WHERE e.userid = u.userid AND ts > confirmed_at AND level = 'paid') AS played_at
    FROM confirmed u
)
SELECT date_trunc('week', entered_at)::DATE AS cohort_week, count(*) AS free_listeners,
       count(viewed_at) AS viewed, count(confirmed_at) AS confirmed, count(played_at) AS played_paid
FROM paid
GROUP BY ALL
