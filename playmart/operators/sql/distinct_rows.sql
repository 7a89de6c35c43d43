SELECT DISTINCT userid, location, useragent FROM staging_events
