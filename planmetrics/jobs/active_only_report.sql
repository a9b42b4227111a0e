-- The operator report over active registry rows.
-- DuckDB over the raw tables registered as views under their own names.
WITH reg AS (
    SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age
    FROM beneficiaries WHERE NOT coalesce(cd_bene_motiv_cancelamento <> '', false)
), prov AS (
    SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, de_tipo_contratacao AS label
    FROM plan_providers
), r AS (
    SELECT operator_id,
           count(*) AS beneficiary_count,
           count(*) FILTER (WHERE age <= 15) AS young_count,
           count(*) FILTER (WHERE age >= 60) AS elderly_count,
           count(*) FILTER (WHERE age BETWEEN 15 AND 59) AS working_age_count
    FROM reg WHERE operator_id IS NOT NULL GROUP BY operator_id
), p AS (
    SELECT operator_id,
           count(*) FILTER (WHERE label = 'COLETIVO EMPRESARIAL') AS corporate_count,
           count(*) FILTER (WHERE label = 'INDIVIDUAL OU FAMILIAR') AS individual_count,
           count(*) FILTER (WHERE label IN ('COLETIVO POR ADESAO', 'COLETIVO POR ADESÃO')) AS affinity_count
    FROM prov WHERE operator_id IS NOT NULL GROUP BY operator_id
), g AS (
    SELECT (SELECT count(*) FROM plan_providers) AS provider_rows,
           (SELECT avg(age) FROM reg) AS mean_age
), c AS (
    SELECT coalesce(r.operator_id, p.operator_id) AS operator_id,
           CAST(coalesce(beneficiary_count, 0) AS BIGINT) AS beneficiary_count,
           CAST(coalesce(young_count, 0) AS BIGINT) AS young_count,
           CAST(coalesce(elderly_count, 0) AS BIGINT) AS elderly_count,
           CAST(coalesce(working_age_count, 0) AS BIGINT) AS working_age_count,
           CAST(coalesce(corporate_count, 0) AS BIGINT) AS corporate_count,
           CAST(coalesce(individual_count, 0) AS BIGINT) AS individual_count,
           CAST(coalesce(affinity_count, 0) AS BIGINT) AS affinity_count
    FROM r FULL OUTER JOIN p ON r.operator_id = p.operator_id
)
SELECT c.operator_id,
       c.beneficiary_count,
       CAST(g.provider_rows AS BIGINT) AS provider_rows,
       c.young_count, c.elderly_count, c.working_age_count,
       c.corporate_count, c.individual_count, c.affinity_count,
       c.corporate_count + c.affinity_count AS collective_count,
       c.corporate_count + c.individual_count + c.affinity_count AS contract_total,
       (c.corporate_count + c.affinity_count)
           / NULLIF(c.corporate_count + c.individual_count + c.affinity_count, 0) * 100 AS collective_pct,
       c.elderly_count / NULLIF(c.beneficiary_count, 0) * 100 AS elderly_pct,
       (c.young_count + c.elderly_count) / NULLIF(c.working_age_count, 0) * 100 AS dependency_ratio,
       c.elderly_count / NULLIF(c.young_count, 0) * 100 AS ageing_index,
       g.mean_age
FROM c, g
