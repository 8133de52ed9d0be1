-- The columns of the licence findings that follow from the base phrases alone.
WITH phrases (phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'), ('mit license', 'mit')
),
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
contexts AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead || ' ' AS context
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
),
places AS (SELECT doc_id, place, label FROM contexts JOIN phrases ON starts_with(context, phrase || ' '))
SELECT
    doc_id,
    len(words) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
