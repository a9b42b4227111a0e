-- Typed registry rows whose operator code parses.
-- DuckDB over the raw tables registered as views under their own names.
SELECT bene_id, ref_month, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id,
       CASE WHEN upper(trim(tp_sexo)) IN ('F', 'M') THEN upper(trim(tp_sexo)) END AS sex,
       CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS birth_year, 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age,
       coalesce(cd_bene_motiv_cancelamento <> '', false) AS cancelled, sg_uf, cd_plano AS plan_id, source_file,
       CAST(dt_carga AS TIMESTAMP) AS load_time
FROM beneficiaries WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NOT NULL
