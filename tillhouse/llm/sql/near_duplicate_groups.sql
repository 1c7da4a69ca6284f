WITH RECURSIVE texts AS ($document_words),
words AS (
    SELECT document, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM texts
),
shingles AS (
    SELECT DISTINCT document, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT document, doc_id, count(shingle) AS n_shingles
    FROM (SELECT document, doc_id FROM texts) LEFT JOIN shingles USING (document)
    GROUP BY ALL
),
shared AS (
    SELECT a.document, b.document AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.document <> b.document
    GROUP BY ALL
),
links AS (
    SELECT shared.document, other
    FROM shared JOIN sizes a ON a.document = shared.document JOIN sizes b ON b.document = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reached(document, doc_id) AS (
    SELECT document, doc_id FROM sizes
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (document)
)
SELECT doc_id, n_shingles,
       (SELECT min(doc_id) FROM reached WHERE document = sizes.document) AS component_id,
       (SELECT count(*) FROM links WHERE document = sizes.document) AS n_links
FROM sizes
