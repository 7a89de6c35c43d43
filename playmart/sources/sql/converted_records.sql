-- One row per object: its convertible texts by column, and its first column that fails.
SELECT source, file_path, line_no,
       map(list(column_name ORDER BY column_no),
           list(CASE WHEN data_type = 'string' THEN text WHEN converts THEN digits END
                ORDER BY column_no)) AS v,
       arg_min(column_name, column_no) FILTER (NOT converts) AS failed_column
FROM {{raw_values}}
GROUP BY ALL
