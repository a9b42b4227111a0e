-- Entrants of a month at every operator, and how many of them each later snapshot still shows there.
-- DuckDB over the raw tables registered as views under their own names.
WITH months AS (SELECT DISTINCT ref_month AS month FROM beneficiaries WHERE ref_month IS NOT NULL),
snapshots AS (
    SELECT month, bene_id, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id,
           NOT coalesce(cd_bene_motiv_cancelamento <> '', false) AS active
    FROM (
        SELECT *, row_number() OVER (PARTITION BY month, bene_id ORDER BY ref_month DESC, dt_carga DESC NULLS LAST, source_file ASC NULLS LAST,
                     cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                     cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                     cd_municipio ASC NULLS LAST) AS rn
        FROM months JOIN beneficiaries ON ref_month <= month
    ) WHERE rn = 1
),
insured AS (SELECT month, bene_id, operator_id FROM snapshots WHERE active AND operator_id IS NOT NULL),
entries AS (
    SELECT bene_id, TRY_CAST(trim(cd_operadora) AS INTEGER) AS operator_id, min(ref_month) AS entry_month
    FROM beneficiaries WHERE regexp_full_match(trim(cd_operadora), '[0-9]+') AND TRY_CAST(trim(cd_operadora) AS INTEGER) IS NOT NULL
    GROUP BY ALL
)
SELECT e.operator_id, entry_month, m.month AS ref_month,
       (m.month // 100 - entry_month // 100) * 12 + m.month % 100 - entry_month % 100 AS months_since_entry,
       count(*) AS entered, count(i.operator_id) AS retained, count(i.operator_id) / count(*) * 100 AS retention_pct
FROM entries e JOIN months m ON m.month >= entry_month
LEFT JOIN insured i ON i.month = m.month AND i.operator_id = e.operator_id AND i.bene_id IS NOT DISTINCT FROM e.bene_id
GROUP BY e.operator_id, entry_month, m.month
