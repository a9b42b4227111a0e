-- Every raw operator text with its parsed code and row counts.
-- DuckDB over the raw tables registered as views under their own names.
WITH r AS (SELECT cd_operadora AS raw_code, count(*) AS n FROM beneficiaries WHERE cd_operadora IS NOT NULL GROUP BY 1),
p AS (SELECT cd_operadora AS raw_code, count(*) AS n FROM plan_providers WHERE cd_operadora IS NOT NULL GROUP BY 1)
SELECT coalesce(r.raw_code, p.raw_code) AS raw_code, CASE WHEN regexp_full_match(trim(coalesce(r.raw_code, p.raw_code)), '[0-9]+') THEN TRY_CAST(trim(coalesce(r.raw_code, p.raw_code)) AS INTEGER) END AS operator_id,
       CAST(coalesce(r.n, 0) AS BIGINT) AS registry_rows, CAST(coalesce(p.n, 0) AS BIGINT) AS provider_rows
FROM r FULL OUTER JOIN p ON r.raw_code = p.raw_code
