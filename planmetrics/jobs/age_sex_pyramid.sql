-- Rows per operator, sex and five-year age group.
-- DuckDB over the raw tables registered as views under their own names.
SELECT operator_id, sex, CAST(least(floor(age / 5) * 5, 100) AS INTEGER) AS age_group_start, count(*) AS row_count
FROM (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age,
             CASE WHEN upper(trim(tp_sexo)) IN ('F', 'M') THEN upper(trim(tp_sexo)) ELSE 'unknown' END AS sex
      FROM beneficiaries)
WHERE operator_id IS NOT NULL AND age IS NOT NULL GROUP BY ALL
