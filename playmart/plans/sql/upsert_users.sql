WITH plays AS (
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
           ts AS last_play, file_date,
           row_number() OVER (
               PARTITION BY userid
               ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC, gender DESC
           ) AS place
    FROM {{union_batches}}
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
), stored AS (
    SELECT * FROM plays
    WHERE file_date IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY user_id)
)
SELECT w.* EXCLUDE (file_date, place),
       CASE WHEN s.user_id IS NULL THEN 'inserted'
            WHEN [w.first_name, w.last_name, w.gender, w.level]
                 IS DISTINCT FROM [s.first_name, s.last_name, s.gender, s.level] THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM plays w LEFT JOIN stored s ON s.user_id = w.user_id
WHERE w.place = 1
