WITH RECURSIVE peeled AS (
    SELECT *, false AS stable FROM {{listener_songs}}
    UNION ALL
    SELECT user_id, song_id, plays, bool_and(kept) OVER ()
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
                    AND count(*) OVER (PARTITION BY song_id) >= 5 AS kept
          FROM peeled
          WHERE NOT stable)
    QUALIFY kept
)
SELECT user_id, song_id, plays FROM peeled WHERE stable
