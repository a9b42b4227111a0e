-- Overlapping age-band counts per operator.
-- DuckDB over the raw tables registered as views under their own names.
SELECT operator_id, count(*) FILTER (WHERE age <= 15) AS young_count,
       count(*) FILTER (WHERE age >= 60) AS elderly_count,
       count(*) FILTER (WHERE age BETWEEN 15 AND 59) AS working_age_count
FROM (SELECT CASE WHEN regexp_full_match(trim(cd_operadora), '[0-9]+') THEN TRY_CAST(trim(cd_operadora) AS INTEGER) END AS operator_id, 2024 - CASE WHEN regexp_full_match(trim(dt_nascimento), '[0-9]+') THEN TRY_CAST(trim(dt_nascimento) AS INTEGER) END AS age FROM beneficiaries)
WHERE operator_id IS NOT NULL GROUP BY operator_id
