-- Registry rows of the chosen operator.
-- DuckDB over the raw tables registered as views under their own names.
SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, bene_id, ref_month, tp_sexo, dt_nascimento
FROM beneficiaries WHERE CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END IN (SELECT CAST(operadoras AS INTEGER) FROM operator_list WHERE idx = 14)
