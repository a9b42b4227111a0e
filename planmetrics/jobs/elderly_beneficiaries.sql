-- Registry rows aged 60 or over.
-- DuckDB over the raw tables registered as views under their own names.
SELECT bene_id, operator_id, age FROM (SELECT bene_id, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age FROM beneficiaries) WHERE age >= 60
