WITH split AS (
    SELECT row_no, doc_id, regexp_extract_all(body, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM {{lowered_documents}}
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), runs AS (
    SELECT row_no, place, string_agg(word || ' ', '') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS run
    FROM placed
), found AS (
    SELECT row_no, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM runs JOIN (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
    ) AS phrases(phrase, label) ON starts_with(run, phrase)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM split LEFT JOIN found USING (row_no)
