-- Share of distinct records carrying a cancellation per month and operator.
-- DuckDB over the raw tables registered as views under their own names.
SELECT ref_month, operator_id, count(*) AS records, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) * 100 AS cancel_pct
FROM (SELECT ref_month, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, coalesce(cd_bene_motiv_cancelamento <> '', false) AS cancelled
      FROM (SELECT DISTINCT bene_id, ref_month, source_file, cd_operadora, tp_sexo, dt_nascimento, cd_bene_motiv_cancelamento, sg_uf, cd_municipio, cd_plano, dt_carga FROM beneficiaries))
WHERE operator_id IS NOT NULL GROUP BY ref_month, operator_id
