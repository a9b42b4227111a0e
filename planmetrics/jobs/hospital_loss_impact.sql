-- Active beneficiaries each hospital serves, and those whom no other hospital of their plan serves in their state.
-- DuckDB over the raw tables registered as views under their own names.
WITH latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST,
                 source_file ASC NULLS LAST, cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries
) WHERE rn = 1),
network AS (SELECT DISTINCT id_plano, sg_uf, cd_cnes FROM plan_providers WHERE cd_cnes IS NOT NULL),
served AS (
    SELECT l.bene_id, l.cd_plano, n.cd_cnes, count(*) OVER (PARTITION BY l.bene_id) AS hospitals
    FROM latest l JOIN network n ON n.id_plano = l.cd_plano AND n.sg_uf = l.sg_uf WHERE NOT coalesce(cd_bene_motiv_cancelamento <> '', false)
)
SELECT cd_cnes, count(*) AS beneficiaries, count(*) FILTER (WHERE hospitals = 1) AS left_without,
       count(DISTINCT cd_plano) FILTER (WHERE hospitals = 1) AS affected_plans
FROM served GROUP BY cd_cnes
