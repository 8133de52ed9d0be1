WITH passages AS (
    SELECT *, if(place + 35 <= n_words, md5_number(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM {{document_words}}
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS occurrences FROM passages),
judged AS (
    SELECT *, max(occurrences) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
