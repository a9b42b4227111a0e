WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w FROM documents
), grams AS (
    SELECT doc_id, hash(unnest(list_distinct(CASE
        WHEN len(w) >= 3 THEN list_transform(range(1, len(w) - 1), lambda i: array_to_string(w[i:i + 2], ' '))
        WHEN len(w) > 0 THEN [array_to_string(w, ' ')] END))) AS gram
    FROM words
), sizes AS (
    SELECT doc_id, count(*) AS n FROM grams GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM grams a JOIN grams b ON a.gram = b.gram AND a.doc_id <> b.doc_id GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 10 * common >= 7 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, linked.b FROM reached JOIN linked ON linked.a = reached.other
), classes AS (
    SELECT doc_id, min(other) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id
)
SELECT doc_id, class_id, class_size, (SELECT count(*) FROM linked WHERE a = doc_id) AS links FROM classes
