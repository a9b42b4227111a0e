-- Least-squares trend of each operator's monthly elderly share.
-- DuckDB over the raw tables registered as views under their own names.
WITH m AS (
    SELECT operator_id, (ref_month // 100) * 12 + ref_month % 100 - (2023 * 12 + 1) AS x,
           count(*) FILTER (WHERE age >= 60) / count(*) * 100 AS y
    FROM (SELECT ref_month, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age FROM beneficiaries)
    WHERE operator_id IS NOT NULL GROUP BY operator_id, ref_month
)
SELECT operator_id, CAST(count(y) AS INTEGER) AS months_used,
       CASE WHEN count(y) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(y) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM m GROUP BY operator_id
