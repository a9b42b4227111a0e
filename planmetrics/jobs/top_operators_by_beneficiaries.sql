-- The ten operators with the most registry rows.
-- DuckDB over the raw tables registered as views under their own names.
WITH c AS (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, count(*) AS n FROM beneficiaries GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, operator_id) AS INTEGER) AS rank, operator_id,
       n AS beneficiary_count, n / (SELECT sum(n) FROM c) * 100 AS market_share_pct
FROM c WHERE operator_id IS NOT NULL ORDER BY n DESC, operator_id LIMIT 10
