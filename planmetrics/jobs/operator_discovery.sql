-- Distinct registry operator codes numbered in ascending order from 0.
-- DuckDB over the raw tables registered as views under their own names.
SELECT CAST(row_number() OVER (ORDER BY operadoras) - 1 AS BIGINT) AS idx, operadoras FROM (
    SELECT DISTINCT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operadoras FROM beneficiaries
) WHERE operadoras IS NOT NULL
