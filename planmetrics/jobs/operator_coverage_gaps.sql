-- Operators missing from at least one of registry, provider table and saved list.
-- DuckDB over the raw tables registered as views under their own names.
WITH r AS (SELECT operator_id, count(*) AS n FROM (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id FROM beneficiaries)
           WHERE operator_id IS NOT NULL GROUP BY 1),
p AS (SELECT operator_id, count(*) AS n FROM (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id FROM plan_providers)
      WHERE operator_id IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT CAST(operadoras AS INTEGER) AS operator_id FROM operator_list),
codes AS (SELECT operator_id FROM r UNION SELECT operator_id FROM p UNION SELECT operator_id FROM l)
SELECT c.operator_id, r.n IS NOT NULL AS in_registry, p.n IS NOT NULL AS in_providers, l.operator_id IS NOT NULL AS in_list,
       CAST(coalesce(r.n, 0) AS BIGINT) AS registry_rows, CAST(coalesce(p.n, 0) AS BIGINT) AS provider_rows
FROM codes c LEFT JOIN r USING (operator_id) LEFT JOIN p USING (operator_id) LEFT JOIN l USING (operator_id)
WHERE r.n IS NULL OR p.n IS NULL OR l.operator_id IS NULL
