-- Hospitals ranked by the number of operators including them.
-- DuckDB over the raw tables registered as views under their own names.
WITH h AS (
    SELECT cd_cnes, min(nm_prestador) AS provider_name, count(DISTINCT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END) AS operator_count,
           count(DISTINCT id_plano) AS plan_count
    FROM plan_providers WHERE cd_cnes IS NOT NULL GROUP BY cd_cnes
)
SELECT cd_cnes, provider_name, operator_count, plan_count,
       CAST(row_number() OVER (ORDER BY operator_count DESC, plan_count DESC, cd_cnes) AS INTEGER) AS rank
FROM h
