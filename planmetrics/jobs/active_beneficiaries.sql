-- Registry rows without a cancellation reason.
-- DuckDB over the raw tables registered as views under their own names.
SELECT bene_id, ref_month, cd_operadora, dt_nascimento FROM beneficiaries WHERE NOT coalesce(cd_bene_motiv_cancelamento <> '', false)
