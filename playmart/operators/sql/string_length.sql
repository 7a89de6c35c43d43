SELECT length(title)::INTEGER AS title_length, count(*) AS records FROM staging_songs GROUP BY 1
