-- Gains and losses of every operator between snapshots of consecutive months.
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
pairs AS (SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM months),
seen AS (
    SELECT p.month, operator_id, bene_id, bool_or(i.month = p.month) AS now, bool_or(i.month = p.earlier) AS before
    FROM pairs p JOIN insured i ON i.month = p.month OR i.month = p.earlier
    WHERE p.earlier IS NOT NULL GROUP BY ALL
)
SELECT month AS ref_month, operator_id, count(*) FILTER (before) AS previous_count, count(*) FILTER (now AND NOT before) AS gained,
       count(*) FILTER (before AND NOT now) AS lost, count(*) FILTER (now) AS current_count
FROM seen GROUP BY month, operator_id
