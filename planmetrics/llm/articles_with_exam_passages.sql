-- Every occurrence of a passage's word counts for the stretches that begin from "start" to its place.
WITH article_words AS (
    SELECT article_id, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM (SELECT article_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w FROM articles)
), passage_words AS (
    SELECT passage_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')) AS word FROM exam_passages
), wanted AS (
    SELECT passage_id, word, count(*) AS times, sum(count(*)) OVER (PARTITION BY passage_id) AS n
    FROM passage_words GROUP BY passage_id, word
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY article_id, word ORDER BY place) AS i FROM article_words
), ranges AS (
    SELECT a.article_id, passage_id, n, greatest(coalesce(b.place, -1000000) + 1, a.place - n + 1) AS start, a.place
    FROM numbered a JOIN wanted USING (word)
    LEFT JOIN numbered b ON b.article_id = a.article_id AND b.word = a.word AND b.i = a.i - times
), steps AS (
    SELECT article_id, passage_id, n, start AS spot, 1 AS step FROM ranges
    UNION ALL SELECT article_id, passage_id, n, place + 1, -1 FROM ranges
), held AS (
    SELECT article_id, passage_id, n, sum(step) OVER (PARTITION BY article_id, passage_id ORDER BY spot) AS words FROM steps
)
SELECT article_id, passage_id, max(words)::DOUBLE / any_value(n)::DOUBLE AS word_share
FROM held GROUP BY article_id, passage_id HAVING max(words)::DOUBLE / any_value(n)::DOUBLE >= 0.8::DOUBLE
