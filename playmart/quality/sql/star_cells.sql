-- Every value of the five star tables as text.
SELECT 'songplays' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {{surrogate_key}})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {{build_users}})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'songs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {{build_songs}})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'artists', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {{build_artists}})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'time', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {{build_time}})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
