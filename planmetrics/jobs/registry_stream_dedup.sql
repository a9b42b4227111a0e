-- Each distinct registry row once.
-- DuckDB over the raw tables registered as views under their own names.
SELECT DISTINCT bene_id, ref_month, source_file, cd_operadora, tp_sexo, dt_nascimento, cd_bene_motiv_cancelamento, sg_uf, cd_municipio, cd_plano, CAST(dt_carga AS TIMESTAMP) AS dt_carga FROM beneficiaries
