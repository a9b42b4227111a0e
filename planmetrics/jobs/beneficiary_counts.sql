-- Registry rows per operator.
-- DuckDB over the raw tables registered as views under their own names.
SELECT operator_id, count(*) AS beneficiary_count FROM (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id FROM beneficiaries)
WHERE operator_id IS NOT NULL GROUP BY operator_id
