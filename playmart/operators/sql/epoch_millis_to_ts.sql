SELECT DISTINCT userid,
       CASE WHEN registration BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(floor(registration)::BIGINT) END AS registered_at
FROM staging_events
