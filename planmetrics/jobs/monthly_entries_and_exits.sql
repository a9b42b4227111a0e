-- Beneficiaries entering and leaving each operator per month.
-- DuckDB over the raw tables registered as views under their own names.
WITH k AS (SELECT bene_id, ref_month, CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, coalesce(cd_bene_motiv_cancelamento <> '', false) AS cancelled FROM beneficiaries),
e AS (SELECT operator_id, first_month AS ref_month, count(*) AS entries FROM (
          SELECT bene_id, operator_id, min(ref_month) AS first_month FROM k WHERE operator_id IS NOT NULL GROUP BY 1, 2
      ) GROUP BY 1, 2),
x AS (SELECT operator_id, ref_month, count(DISTINCT bene_id) AS exits FROM k
      WHERE operator_id IS NOT NULL AND cancelled GROUP BY 1, 2)
SELECT coalesce(e.ref_month, x.ref_month) AS ref_month, coalesce(e.operator_id, x.operator_id) AS operator_id,
       CAST(coalesce(entries, 0) AS BIGINT) AS entries, CAST(coalesce(exits, 0) AS BIGINT) AS exits,
       CAST(coalesce(entries, 0) - coalesce(exits, 0) AS BIGINT) AS net
FROM e FULL OUTER JOIN x ON e.operator_id = x.operator_id AND e.ref_month = x.ref_month
