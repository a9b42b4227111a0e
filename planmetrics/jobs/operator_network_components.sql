-- Connected components of operators sharing hospital providers (transitive closure).
-- DuckDB over the raw tables registered as views under their own names.
WITH RECURSIVE edges AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, cd_cnes FROM plan_providers
    WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NOT NULL AND cd_cnes IS NOT NULL
), linked AS (
    SELECT DISTINCT a.operator_id AS src, b.operator_id AS dst FROM edges a JOIN edges b ON a.cd_cnes = b.cd_cnes
), reach(src, dst) AS (
    SELECT src, dst FROM linked
    UNION
    SELECT r.src, l.dst FROM reach r JOIN linked l ON r.dst = l.src
)
SELECT src AS operator_id, min(dst) AS component_id, count(DISTINCT dst) AS component_size
FROM reach GROUP BY src
