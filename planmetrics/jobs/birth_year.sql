-- Parsed birth year of every registry row.
-- DuckDB over the raw tables registered as views under their own names.
SELECT dt_nascimento, CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS birth_year FROM beneficiaries
