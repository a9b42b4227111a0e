-- Parsed operator code of every provider row.
-- DuckDB over the raw tables registered as views under their own names.
SELECT cd_operadora, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id FROM plan_providers
