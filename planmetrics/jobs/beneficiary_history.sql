-- Periods with the same operator, plan and status of every beneficiary.
-- DuckDB over the raw tables registered as views under their own names.
WITH monthly AS (
    SELECT bene_id, ref_month, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, cd_plano AS plan_id, NOT coalesce(cd_bene_motiv_cancelamento <> '', false) AS active
    FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bene_id, ref_month ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST,
                 source_file ASC NULLS LAST, cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries
) WHERE rn = 1)
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR operator_id IS DISTINCT FROM lag(operator_id) OVER w
              OR plan_id IS DISTINCT FROM lag(plan_id) OVER w OR active <> lag(active) OVER w AS starts
    FROM monthly WINDOW w AS (PARTITION BY bene_id ORDER BY ref_month)
)
SELECT bene_id, ref_month AS valid_from, lead(ref_month) OVER (PARTITION BY bene_id ORDER BY ref_month) AS valid_to,
       operator_id, plan_id, active
FROM marked WHERE starts
