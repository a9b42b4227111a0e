-- Every raw birth text with the birth year it gives.
-- DuckDB over the raw tables registered as views under their own names.
SELECT dt_nascimento AS raw_birth, CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS birth_year, count(*) AS row_count
FROM beneficiaries WHERE dt_nascimento IS NOT NULL GROUP BY dt_nascimento
