-- Registry rows rejected for a missing or unreadable operator code.
-- DuckDB over the raw tables registered as views under their own names.
SELECT bene_id, ref_month, source_file, cd_operadora AS raw_operator, CASE WHEN cd_operadora IS NULL OR trim(cd_operadora) = '' THEN 'missing_operator'
            WHEN CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NULL THEN 'bad_operator' END AS reason
FROM beneficiaries WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NULL
