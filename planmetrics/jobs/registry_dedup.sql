-- Rows in, distinct rows out and repeated rows per registry file.
-- DuckDB over the raw tables registered as views under their own names.
WITH d AS (SELECT source_file, count(*) AS copies FROM beneficiaries GROUP BY bene_id, ref_month, source_file, cd_operadora, tp_sexo, dt_nascimento, cd_bene_motiv_cancelamento, sg_uf, cd_municipio, cd_plano, dt_carga)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows_in, count(*) AS rows_out,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY source_file
