-- Indicators of every month and operator over the people insured then.
-- DuckDB over the raw tables registered as views under their own names.
WITH months AS (SELECT DISTINCT ref_month AS month FROM beneficiaries WHERE ref_month IS NOT NULL),
snapshots AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY month, bene_id ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST,
                 source_file ASC NULLS LAST, cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM months JOIN beneficiaries ON ref_month <= month
) WHERE rn = 1),
labels AS (
    SELECT id_plano, CASE translate(upper(trim(replace(de_tipo_contratacao, 'Ãƒ', 'Ã'))), 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN')
           WHEN 'COLETIVO EMPRESARIAL' THEN 'corporate' WHEN 'INDIVIDUAL OU FAMILIAR' THEN 'individual' WHEN 'COLETIVO POR ADESAO' THEN 'affinity' ELSE 'other' END AS kind
    FROM plan_providers WHERE de_tipo_contratacao IS NOT NULL
),
kinds AS (SELECT id_plano, kind FROM labels GROUP BY id_plano, kind QUALIFY row_number() OVER (PARTITION BY id_plano ORDER BY count(*) DESC, kind) = 1),
people AS (
    SELECT month, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, kind,
           month // 100 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age
    FROM snapshots LEFT JOIN kinds ON id_plano = cd_plano WHERE NOT coalesce(cd_bene_motiv_cancelamento <> '', false)
),
means AS (SELECT month, avg(age) AS mean_age FROM people GROUP BY month),
counts AS (
    SELECT month, operator_id, count(*) AS n, count(*) FILTER (age <= 15) AS young, count(*) FILTER (age >= 60) AS old, count(*) FILTER (age BETWEEN 15 AND 59) AS working,
           count(*) FILTER (kind = 'corporate') AS corporate, count(*) FILTER (kind = 'individual') AS individual, count(*) FILTER (kind = 'affinity') AS affinity
    FROM people WHERE operator_id IS NOT NULL GROUP BY month, operator_id
)
SELECT month AS ref_month, operator_id, n, young, old, working, corporate, individual, affinity,
       (corporate + affinity) / nullif(corporate + individual + affinity, 0) * 100 AS collective_pct, old / n * 100 AS elderly_pct,
       (young + old) / nullif(working, 0) * 100 AS dependency_ratio, old / nullif(young, 0) * 100 AS ageing_index, mean_age
FROM counts JOIN means USING (month)
