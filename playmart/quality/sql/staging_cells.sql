-- Every value of both staging tables as text. The tables have no column name in common.
SELECT * FROM (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_events)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_songs)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
) JOIN {{staging_columns}} USING (column_name)
