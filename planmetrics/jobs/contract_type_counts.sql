-- Contract-type row counts per operator.
-- DuckDB over the raw tables registered as views under their own names.
SELECT operator_id,
       count(*) FILTER (WHERE de_tipo_contratacao = 'COLETIVO EMPRESARIAL') AS corporate_count,
       count(*) FILTER (WHERE de_tipo_contratacao = 'INDIVIDUAL OU FAMILIAR') AS individual_count,
       count(*) FILTER (WHERE de_tipo_contratacao IN ('COLETIVO POR ADESAO', 'COLETIVO POR ADESÃO')) AS affinity_count
FROM (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, de_tipo_contratacao FROM plan_providers)
WHERE operator_id IS NOT NULL GROUP BY operator_id
