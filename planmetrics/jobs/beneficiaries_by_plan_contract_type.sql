-- Beneficiaries per operator and their plan's most frequent contract label.
-- DuckDB over the raw tables registered as views under their own names.
WITH latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST, source_file ASC NULLS LAST,
                 cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries
) WHERE rn = 1),
ranked AS (
    SELECT id_plano, de_tipo_contratacao AS label FROM (
        SELECT id_plano, de_tipo_contratacao,
               row_number() OVER (PARTITION BY id_plano ORDER BY n DESC, de_tipo_contratacao) AS r
        FROM (SELECT id_plano, de_tipo_contratacao, count(*) AS n FROM plan_providers
              WHERE de_tipo_contratacao IS NOT NULL GROUP BY ALL)
    ) WHERE r = 1
)
SELECT CASE WHEN regexp_full_match(trim(l.cd_operadora), '[0-9]+') THEN TRY_CAST(trim(l.cd_operadora) AS INTEGER) END AS operator_id, coalesce(ranked.label, 'unknown') AS contract_type,
       count(*) AS beneficiaries,
       count(*) FILTER (WHERE NOT coalesce(l.cd_bene_motiv_cancelamento <> '', false)) AS active_beneficiaries
FROM latest l LEFT JOIN ranked ON l.cd_plano = ranked.id_plano
WHERE CASE WHEN regexp_full_match(trim(l.cd_operadora), '[0-9]+') THEN TRY_CAST(trim(l.cd_operadora) AS INTEGER) END IS NOT NULL GROUP BY ALL
