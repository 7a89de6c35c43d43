SELECT table_name, column_name, required AS declared_required,
       count(text) = count(*) AS suggested_required, width AS declared_width,
       CASE WHEN width IS NOT NULL THEN 2 ** ceil(log2(greatest(max(length(text)), 1))) END::BIGINT
           AS suggested_width
FROM {{ruled_cells}}
GROUP BY table_name, column_name, required, width
