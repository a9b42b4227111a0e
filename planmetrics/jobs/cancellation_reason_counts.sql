-- Cancelled rows per operator and reason.
-- DuckDB over the raw tables registered as views under their own names.
SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, cd_bene_motiv_cancelamento AS reason, count(*) AS row_count,
       count(DISTINCT bene_id) AS beneficiaries
FROM beneficiaries WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NOT NULL AND coalesce(cd_bene_motiv_cancelamento <> '', false) GROUP BY ALL
