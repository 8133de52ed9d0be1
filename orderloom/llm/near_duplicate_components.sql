WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM {{lower_case_words}}
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n_words
),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id AS reached, other.doc_id AS neighbour
    FROM sets one JOIN sets other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
paths AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, neighbour FROM paths JOIN links USING (reached)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM paths LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
GROUP BY ALL
