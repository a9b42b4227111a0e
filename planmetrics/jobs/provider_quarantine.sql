-- Plan-provider rows rejected for a missing or unreadable operator code.
-- DuckDB over the raw tables registered as views under their own names.
SELECT id_plano, cd_cnes, cd_operadora AS raw_operator,
       CASE WHEN coalesce(trim(cd_operadora), '') = '' THEN 'missing_operator' ELSE 'bad_operator' END AS reason
FROM plan_providers WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NULL
