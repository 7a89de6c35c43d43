WITH staging_events AS {{load_event_log}}, staging_songs AS {{load_song_catalog}}, sections AS (
    SELECT 'profile_sources' AS section, count(*) AS row_count, sum(missing) AS total
    FROM {{profile_sources}}
    UNION ALL SELECT 'page_counts', count(*), sum(events) FROM {{page_counts}}
    UNION ALL SELECT 'key_frequencies', count(*), sum(row_count) FROM {{key_frequencies}}
    UNION ALL SELECT 'busiest_timestamps', count(*), sum(plays) FROM {{busiest_timestamps}}
    UNION ALL SELECT 'profile_lenient_songplays', count(*), sum(missing)
              FROM {{profile_lenient_songplays}}
    UNION ALL SELECT 'most_repeated_songplays', count(*), sum(copies)
              FROM {{most_repeated_songplays}}
)
SELECT section, row_count, coalesce(total, 0)::BIGINT AS total FROM sections
