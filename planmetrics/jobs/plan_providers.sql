-- Plan-provider rows with canonical names.
-- DuckDB over the raw tables registered as views under their own names.
SELECT id_plano AS plan_id, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, contratacao AS contract_class,
       de_tipo_contratacao AS contract_type, sg_uf AS state FROM plan_providers
