-- The columns of the quality verdicts that need no model.
WITH phrases AS (
    SELECT *, if(place + 8 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM {{document_words}}
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
counted AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) AS occurrences FROM phrases),
judged AS (
    SELECT *, max(occurrences) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) > 1 AS repeated FROM counted
),
by_words AS (
    SELECT
        doc_id,
        count(word) AS n_words,
        coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(word) FILTER (repeated) AS n_repeat_words
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
),
by_lines AS (
    SELECT doc_id, text, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM documents
)
SELECT
    by_words.*,
    coalesce(len(regexp_extract_all(text, '[#*$%&|<>]')), 0) AS n_symbols,
    coalesce(len(lines) - len(list_distinct(lines)), 0) AS n_dup_lines,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM by_words JOIN by_lines USING (doc_id)
