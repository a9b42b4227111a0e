-- Band counts per (operator, state), per operator and in total.
-- DuckDB over the raw tables registered as views under their own names.
WITH b AS (SELECT operator_id, sg_uf, count(*) AS beneficiary_count,
       count(*) FILTER (WHERE age <= 15) AS young_count,
       count(*) FILTER (WHERE age >= 60) AS elderly_count,
       count(*) FILTER (WHERE age BETWEEN 15 AND 59) AS working_age_count
    FROM (SELECT sg_uf, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age FROM beneficiaries)
    WHERE operator_id IS NOT NULL AND sg_uf IS NOT NULL GROUP BY operator_id, sg_uf)
SELECT 'operator_state' AS level, operator_id, sg_uf, beneficiary_count, young_count, elderly_count, working_age_count FROM b
UNION ALL
SELECT 'operator', operator_id, NULL, CAST(sum(beneficiary_count) AS BIGINT), CAST(sum(young_count) AS BIGINT),
       CAST(sum(elderly_count) AS BIGINT), CAST(sum(working_age_count) AS BIGINT) FROM b GROUP BY operator_id
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(beneficiary_count) AS BIGINT), CAST(sum(young_count) AS BIGINT),
       CAST(sum(elderly_count) AS BIGINT), CAST(sum(working_age_count) AS BIGINT) FROM b
