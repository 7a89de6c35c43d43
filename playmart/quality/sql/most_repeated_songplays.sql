SELECT concat(floor(epoch_us(ts) / 1000)::BIGINT, '-', userid, '-', level, '-', song_id, '-',
              artist_id, '-', session_id, '-', location, '-', useragent) AS row_key,
       sum(multiplicity)::BIGINT AS copies
FROM {{build_songplays_lenient}}
GROUP BY ALL
ORDER BY copies DESC, row_key
LIMIT 10
