-- Hospitals of each operator's plans per 10,000 of its beneficiaries, by state.
-- DuckDB over the raw tables registered as views under their own names.
WITH latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST, source_file ASC NULLS LAST,
                 cd_plano ASC NULLS LAST, cd_operadora ASC NULLS LAST, dt_nascimento ASC NULLS LAST,
                 cd_bene_motiv_cancelamento ASC NULLS LAST, tp_sexo ASC NULLS LAST, sg_uf ASC NULLS LAST,
                 cd_municipio ASC NULLS LAST) AS rn FROM beneficiaries
) WHERE rn = 1),
people AS (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, sg_uf, count(*) AS n FROM latest
           WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NOT NULL AND sg_uf IS NOT NULL GROUP BY ALL),
net AS (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, sg_uf, count(DISTINCT cd_cnes) AS h FROM plan_providers
        WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IS NOT NULL AND sg_uf IS NOT NULL GROUP BY ALL)
SELECT coalesce(people.operator_id, net.operator_id) AS operator_id, coalesce(people.sg_uf, net.sg_uf) AS sg_uf,
       CAST(coalesce(n, 0) AS BIGINT) AS beneficiaries, CAST(coalesce(h, 0) AS BIGINT) AS hospitals,
       coalesce(h, 0) * 10000 / NULLIF(coalesce(n, 0), 0) AS hospitals_per_10k
FROM people FULL OUTER JOIN net ON people.operator_id = net.operator_id AND people.sg_uf = net.sg_uf
