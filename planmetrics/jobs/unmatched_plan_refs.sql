-- Registry plan references naming no plan of the provider table.
-- DuckDB over the raw tables registered as views under their own names.
SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, cd_plano, count(*) AS row_count, count(DISTINCT bene_id) AS beneficiaries
FROM beneficiaries b
WHERE cd_plano IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plan_providers p WHERE p.id_plano = b.cd_plano)
GROUP BY ALL
