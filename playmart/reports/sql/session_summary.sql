WITH events AS (
    SELECT DISTINCT session_id, userid, ts, iteminsession, page, status
    FROM staging_events
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT session_id, count(DISTINCT userid) AS users, min(ts) AS started, max(ts) AS ended,
       count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(*) FILTER (status >= 400) AS errors,
       first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM events
GROUP BY session_id
