SELECT column_name,
       list_position(['user_id', 'first_name', 'last_name', 'gender', 'level'], column_name)
           AS column_no,
       CASE WHEN column_name = 'user_id' THEN 'bigint' ELSE 'string' END AS data_type,
       count(*) AS total_rows, count(*) - count(text) AS missing, count(text) AS present,
       (max(length(text)) FILTER (column_name <> 'user_id'))::INTEGER AS max_length
FROM (SELECT COLUMNS(*)::VARCHAR FROM {{build_users}})
     UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
