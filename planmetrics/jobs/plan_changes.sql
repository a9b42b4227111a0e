-- Plan moves between consecutive distinct records, per operator.
-- DuckDB over the raw tables registered as views under their own names.
WITH d AS (SELECT DISTINCT bene_id, ref_month, source_file, cd_operadora, tp_sexo, dt_nascimento, cd_bene_motiv_cancelamento, sg_uf, cd_municipio, cd_plano, dt_carga FROM beneficiaries),
o AS (
    SELECT bene_id, cd_plano, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id,
           lag(cd_plano) OVER (PARTITION BY bene_id ORDER BY ref_month, dt_carga, source_file, cd_plano ASC NULLS LAST,
                               cd_operadora ASC NULLS LAST, tp_sexo ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                               cd_bene_motiv_cancelamento ASC NULLS LAST, sg_uf ASC NULLS LAST, cd_municipio ASC NULLS LAST) AS prev
    FROM d
)
SELECT operator_id, count(*) AS changes, count(DISTINCT bene_id) AS beneficiaries
FROM o WHERE cd_plano IS NOT NULL AND prev IS NOT NULL AND cd_plano <> prev AND operator_id IS NOT NULL
GROUP BY operator_id
