-- Beneficiaries whose last record is active but at least three months older than the registry.
-- DuckDB over the raw tables registered as views under their own names.
WITH latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST,
                 source_file ASC NULLS LAST, cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries
) WHERE rn = 1),
counted AS (
    SELECT *, (SELECT max(ref_month // 100 * 12 + ref_month % 100) FROM beneficiaries) - (ref_month // 100 * 12 + ref_month % 100) AS months_missing
    FROM latest WHERE NOT coalesce(cd_bene_motiv_cancelamento <> '', false)
)
SELECT bene_id, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id,
       cd_plano AS plan_id, ref_month AS last_month, months_missing
FROM counted WHERE months_missing >= 3
