SELECT table_name, row_count FROM {{table_sizes}}
UNION ALL SELECT 'published_songplays', count(*) FROM {{publish_checked_songplays}} WHERE published
UNION ALL SELECT 'rejected_songplays', count(*) FROM {{publish_checked_songplays}} WHERE NOT published
