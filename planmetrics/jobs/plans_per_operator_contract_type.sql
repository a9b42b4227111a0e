-- Distinct plans and rows per operator and contract label.
-- DuckDB over the raw tables registered as views under their own names.
SELECT operator_id, contract_type, count(DISTINCT id_plano) AS plans, count(*) AS provider_rows
FROM (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, de_tipo_contratacao AS contract_type, id_plano FROM plan_providers)
WHERE operator_id IS NOT NULL GROUP BY operator_id, contract_type
