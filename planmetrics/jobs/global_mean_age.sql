-- Mean age of the whole registry.
-- DuckDB over the raw tables registered as views under their own names.
SELECT avg(age) AS mean_age, count(age) AS age_count FROM (SELECT 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age FROM beneficiaries)
