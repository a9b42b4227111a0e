-- Cancellations per operator and contract type of each beneficiary's last plan.
-- DuckDB over the raw tables registered as views under their own names.
WITH latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST,
                 source_file ASC NULLS LAST, cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries
) WHERE rn = 1),
planned AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST,
                 source_file ASC NULLS LAST, cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries WHERE cd_plano IS NOT NULL
) WHERE rn = 1),
kinds AS (
    SELECT id_plano, kind, row_number() OVER (PARTITION BY id_plano ORDER BY count(*) DESC, kind) AS r FROM (
        SELECT id_plano, CASE strip_accents(upper(trim(replace(de_tipo_contratacao, 'Ãƒ', 'Ã')))) WHEN 'COLETIVO EMPRESARIAL' THEN 'corporate'
                    WHEN 'INDIVIDUAL OU FAMILIAR' THEN 'individual' WHEN 'COLETIVO POR ADESAO' THEN 'affinity' ELSE 'other' END AS kind
        FROM plan_providers WHERE de_tipo_contratacao IS NOT NULL
    ) GROUP BY id_plano, kind
),
people AS (
    SELECT CASE WHEN regexp_full_match(trim(l.cd_operadora), '[0-9]+') THEN TRY_CAST(trim(l.cd_operadora) AS INTEGER) END AS operator_id, coalesce(k.kind, 'unknown') AS contract_type,
           coalesce(l.cd_bene_motiv_cancelamento <> '', false) AS gone
    FROM latest l LEFT JOIN planned p ON l.bene_id IS NOT DISTINCT FROM p.bene_id LEFT JOIN kinds k ON k.id_plano = p.cd_plano AND k.r = 1
)
SELECT operator_id, contract_type, count(*) AS beneficiaries, count(*) FILTER (WHERE gone) AS cancelled,
       count(*) FILTER (WHERE gone) / count(*) * 100 AS cancelled_pct
FROM people WHERE operator_id IS NOT NULL GROUP BY operator_id, contract_type
