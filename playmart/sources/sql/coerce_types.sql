SELECT file_path, line_no,
       v['artist'] AS artist, v['auth'] AS auth, v['firstname'] AS firstname,
       v['gender'] AS gender, v['iteminsession']::INTEGER AS iteminsession,
       v['lastname'] AS lastname, v['length']::DOUBLE AS length, v['level'] AS level,
       v['location'] AS location, v['method'] AS method, v['page'] AS page,
       v['registration']::DOUBLE AS registration, v['session_id']::BIGINT AS session_id,
       v['song'] AS song, v['status']::INTEGER AS status, epoch_ms(v['ts']::BIGINT) AS ts,
       v['useragent'] AS useragent, v['userid']::BIGINT AS userid, failed_column AS column_name
FROM {{converted_records}}
WHERE source = 'log'
