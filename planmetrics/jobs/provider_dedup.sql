-- Rows in, distinct rows out and repeated rows per operator of the plan-provider table.
-- DuckDB over the raw tables registered as views under their own names.
WITH d AS (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, count(*) AS copies FROM plan_providers GROUP BY id_plano, cd_operadora, contratacao, de_tipo_contratacao, sg_uf, cd_cnes, nm_prestador, cd_municipio)
SELECT operator_id, CAST(sum(copies) AS BIGINT) AS rows_in, count(*) AS rows_out,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY operator_id
