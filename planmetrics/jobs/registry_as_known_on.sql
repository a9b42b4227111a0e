-- Versions of every beneficiary's record of a month, by the load times that changed it.
-- DuckDB over the raw tables registered as views under their own names.
WITH known AS (
    SELECT bene_id, ref_month, dt_carga, {operator: CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END,
           plan: cd_plano, active: NOT coalesce(cd_bene_motiv_cancelamento <> '', false)} AS state
    FROM (SELECT *, row_number() OVER (PARTITION BY bene_id, ref_month, dt_carga ORDER BY source_file ASC NULLS LAST,
                 cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries) WHERE rn = 1
),
versions AS (
    SELECT *, lag(state) OVER loads IS NOT DISTINCT FROM state AS same, row_number() OVER loads AS n
    FROM known WINDOW loads AS (PARTITION BY bene_id, ref_month ORDER BY dt_carga)
)
SELECT bene_id, ref_month, CAST(dt_carga AS TIMESTAMP) AS known_from,
       CAST(lead(dt_carga) OVER (PARTITION BY bene_id, ref_month ORDER BY dt_carga) AS TIMESTAMP) AS known_to,
       state.operator AS operator_id, state.plan AS plan_id, state.active AS active
FROM versions WHERE n = 1 OR NOT same
