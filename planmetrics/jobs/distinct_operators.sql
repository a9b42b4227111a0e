-- Distinct operator codes of the registry.
-- DuckDB over the raw tables registered as views under their own names.
SELECT DISTINCT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id FROM beneficiaries WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NOT NULL
