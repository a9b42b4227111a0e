-- Beneficiaries with a hospital of their plan in their own state, per operator and state.
-- DuckDB over the raw tables registered as views under their own names.
WITH latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST, source_file ASC NULLS LAST,
                 cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries
) WHERE rn = 1),
pairs AS (SELECT DISTINCT id_plano, sg_uf FROM plan_providers WHERE sg_uf IS NOT NULL)
SELECT operator_id, sg_uf, count(*) AS beneficiaries, count(*) FILTER (WHERE local) AS with_local_hospital,
       count(*) FILTER (WHERE local) / count(*) * 100 AS share_pct
FROM (
    SELECT CASE WHEN regexp_full_match(trim(l.cd_operadora), '[0-9]+') THEN TRY_CAST(trim(l.cd_operadora) AS INTEGER) END AS operator_id, l.sg_uf,
           EXISTS (SELECT 1 FROM pairs p WHERE p.id_plano = l.cd_plano AND p.sg_uf = l.sg_uf) AS local
    FROM latest l
) WHERE operator_id IS NOT NULL AND sg_uf IS NOT NULL GROUP BY operator_id, sg_uf
