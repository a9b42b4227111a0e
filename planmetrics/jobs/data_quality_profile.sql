-- Column profile of both raw inputs.
-- DuckDB over the raw tables registered as views under their own names.
SELECT 'beneficiaries' AS table_name, 'bene_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE bene_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT bene_id) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'ref_month' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ref_month IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT ref_month) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(source_file) = '') AS BIGINT) AS blank_count, count(DISTINCT source_file) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'cd_operadora' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cd_operadora IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cd_operadora) = '') AS BIGINT) AS blank_count, count(DISTINCT cd_operadora) AS distinct_count, CAST(count(*) FILTER (WHERE cd_operadora IS NOT NULL AND (CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NULL)) AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'tp_sexo' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tp_sexo IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(tp_sexo) = '') AS BIGINT) AS blank_count, count(DISTINCT tp_sexo) AS distinct_count, CAST(count(*) FILTER (WHERE tp_sexo IS NOT NULL AND (tp_sexo NOT IN ('F', 'M'))) AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'dt_nascimento' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dt_nascimento IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(dt_nascimento) = '') AS BIGINT) AS blank_count, count(DISTINCT dt_nascimento) AS distinct_count, CAST(count(*) FILTER (WHERE dt_nascimento IS NOT NULL AND (CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END IS NULL)) AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'cd_bene_motiv_cancelamento' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cd_bene_motiv_cancelamento IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cd_bene_motiv_cancelamento) = '') AS BIGINT) AS blank_count, count(DISTINCT cd_bene_motiv_cancelamento) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'sg_uf' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sg_uf IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(sg_uf) = '') AS BIGINT) AS blank_count, count(DISTINCT sg_uf) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'cd_municipio' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cd_municipio IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cd_municipio) = '') AS BIGINT) AS blank_count, count(DISTINCT cd_municipio) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'cd_plano' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cd_plano IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT cd_plano) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'beneficiaries' AS table_name, 'dt_carga' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dt_carga IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT dt_carga) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM beneficiaries
UNION ALL
SELECT 'plan_providers' AS table_name, 'id_plano' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id_plano IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT id_plano) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM plan_providers
UNION ALL
SELECT 'plan_providers' AS table_name, 'cd_operadora' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cd_operadora IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cd_operadora) = '') AS BIGINT) AS blank_count, count(DISTINCT cd_operadora) AS distinct_count, CAST(count(*) FILTER (WHERE cd_operadora IS NOT NULL AND (CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NULL)) AS BIGINT) AS invalid_count FROM plan_providers
UNION ALL
SELECT 'plan_providers' AS table_name, 'contratacao' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE contratacao IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(contratacao) = '') AS BIGINT) AS blank_count, count(DISTINCT contratacao) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM plan_providers
UNION ALL
SELECT 'plan_providers' AS table_name, 'de_tipo_contratacao' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE de_tipo_contratacao IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(de_tipo_contratacao) = '') AS BIGINT) AS blank_count, count(DISTINCT de_tipo_contratacao) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM plan_providers
UNION ALL
SELECT 'plan_providers' AS table_name, 'sg_uf' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sg_uf IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(sg_uf) = '') AS BIGINT) AS blank_count, count(DISTINCT sg_uf) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM plan_providers
UNION ALL
SELECT 'plan_providers' AS table_name, 'cd_cnes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cd_cnes IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cd_cnes) = '') AS BIGINT) AS blank_count, count(DISTINCT cd_cnes) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM plan_providers
UNION ALL
SELECT 'plan_providers' AS table_name, 'nm_prestador' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE nm_prestador IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(nm_prestador) = '') AS BIGINT) AS blank_count, count(DISTINCT nm_prestador) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM plan_providers
UNION ALL
SELECT 'plan_providers' AS table_name, 'cd_municipio' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cd_municipio IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cd_municipio) = '') AS BIGINT) AS blank_count, count(DISTINCT cd_municipio) AS distinct_count, CAST(NULL AS BIGINT) AS invalid_count FROM plan_providers
