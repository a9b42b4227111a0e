-- Providers, plans and rows per operator and state.
-- DuckDB over the raw tables registered as views under their own names.
SELECT operator_id, sg_uf, count(DISTINCT cd_cnes) AS distinct_providers, count(DISTINCT id_plano) AS distinct_plans,
       count(*) AS provider_rows
FROM (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, sg_uf, cd_cnes, id_plano FROM plan_providers)
WHERE operator_id IS NOT NULL AND sg_uf IS NOT NULL GROUP BY operator_id, sg_uf
