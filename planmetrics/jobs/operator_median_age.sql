-- Exact age quartiles per operator.
-- DuckDB over the raw tables registered as views under their own names.
SELECT operator_id, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
       quantile_cont(age, 0.75) AS q3, count(*) AS age_count
FROM (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age FROM beneficiaries)
WHERE operator_id IS NOT NULL AND age IS NOT NULL GROUP BY operator_id
