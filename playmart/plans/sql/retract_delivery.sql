WITH earlier_events AS (FROM staging_events QUALIFY file_date < max(file_date) OVER ()),
earlier_songs AS (FROM staging_songs QUALIFY file_date < max(file_date) OVER ()),
afterwards AS (
    WITH staging_events AS (FROM earlier_events), staging_songs AS (FROM earlier_songs)
    FROM {{table_sizes}}
)
SELECT table_name, a.row_count AS rows_before, b.row_count AS rows_after, b.key_count
FROM {{table_sizes}} a JOIN afterwards b USING (table_name)
