-- Providers, states and rows per plan.
-- DuckDB over the raw tables registered as views under their own names.
SELECT id_plano, min(CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END) AS operator_id, count(*) AS provider_rows,
       count(DISTINCT cd_cnes) AS distinct_providers, count(DISTINCT sg_uf) AS distinct_states
FROM plan_providers GROUP BY id_plano
