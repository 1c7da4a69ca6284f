WITH texts AS ($document_words),
words AS (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY document ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT document, doc_id FROM texts) LEFT JOIN covered USING (document)
GROUP BY document, doc_id
