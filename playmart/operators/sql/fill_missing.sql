SELECT coalesce(COLUMNS('(.*)')::VARCHAR, '') AS '\1' FROM {{build_users}}
