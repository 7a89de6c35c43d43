SELECT column_name, sum(multiplicity)::BIGINT AS total_rows,
       coalesce(sum(multiplicity) FILTER (text IS NULL), 0)::BIGINT AS missing,
       (max(length(coalesce(text, ''))) FILTER (column_name NOT IN ('ts', 'session_id')))::INTEGER
           AS max_length
FROM (SELECT COLUMNS(* EXCLUDE (multiplicity))::VARCHAR, multiplicity
      FROM {{build_songplays_lenient}})
     UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (multiplicity))))
GROUP BY column_name
