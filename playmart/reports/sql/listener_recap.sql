WITH heard AS (
    SELECT DISTINCT userid AS user_id, ts, artist, song
    FROM {{filter_plays}}
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
), favourites AS (
    SELECT user_id, artist AS top_artist, count(*) AS top_artist_plays
    FROM heard
    GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
), days AS (
    SELECT DISTINCT user_id, ts::DATE AS day,
           day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS streak
    FROM heard
), streaks AS (
    SELECT user_id, count(*) AS longest_streak, min(day) AS streak_start
    FROM days
    GROUP BY user_id, streak
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(day)) = 1
)
SELECT user_id, count(*) AS plays, count(DISTINCT artist) AS artists, top_artist, top_artist_plays,
       count(DISTINCT ts::DATE) AS active_days, longest_streak, streak_start
FROM heard JOIN favourites USING (user_id) JOIN streaks USING (user_id)
GROUP BY ALL
