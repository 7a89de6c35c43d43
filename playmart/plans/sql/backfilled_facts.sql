WITH all_songs AS {{insert_select}}
SELECT * FROM (WITH staging_songs AS (SELECT * FROM all_songs) SELECT * FROM {{facts}})
EXCEPT SELECT * FROM {{facts}}
