-- Every word of every document, at its place from 0.
SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS words FROM documents)
